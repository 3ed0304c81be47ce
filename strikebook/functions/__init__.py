"""Column expressions for numeric guards, dates, report formatting and option pricing."""
