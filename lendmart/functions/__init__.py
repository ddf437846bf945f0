"""Column expressions for dates, money, text and the loan status rule."""
