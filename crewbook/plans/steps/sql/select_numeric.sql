SELECT * EXCLUDE (pay_month, pay_grade, day_wage, pay_note, received_at) FROM salary
