"""Column expressions for calendar arithmetic, deterministic random numbers, ranking and campaign economics."""
