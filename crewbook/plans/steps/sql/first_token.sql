SELECT employee_no, applied_date, word AS applied_day FROM leave_words
