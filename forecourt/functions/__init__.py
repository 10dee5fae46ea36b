"""Column expressions shared by the reports, checks and change operators."""
