"""Column expressions shared by the operators: payload fields, times, ordering keys."""
