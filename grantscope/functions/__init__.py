"""Column expressions shared by the operators: text, numbers, codes, dates."""
