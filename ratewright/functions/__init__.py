"""Column expressions shared by the operators: exact arithmetic, bands, dates, labels."""
