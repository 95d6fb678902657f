"""Generic DataFrame operators, independent of the HR tables; column names are passed as arguments.

All are designed for skewed data, where one key may account for a large share of the rows.
"""
