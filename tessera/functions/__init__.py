"""Column expressions shared by the operators (ids, validation, text, hashing)."""
