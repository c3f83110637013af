"""Column expressions shared by the operators: exact money, UTC time, row encoding."""
