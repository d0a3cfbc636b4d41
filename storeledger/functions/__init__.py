"""Column expressions shared by the queries: code lists, normalizers and money helpers."""
