"""Column expressions for casts, wire formats, timestamps, log positions and event ordering."""
