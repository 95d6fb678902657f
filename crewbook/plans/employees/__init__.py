"""Employee master data: cleaning, imputation, change data capture, tenure and reporting lines."""
