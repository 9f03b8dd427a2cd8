"""Column expressions shared by the queries (dates, signed amounts, rounding)."""
