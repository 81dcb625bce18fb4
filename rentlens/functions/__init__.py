"""Column expressions shared by the operators (dates, ages, code recoding)."""
