"""Column expressions for the salon's business rules, and SQL registration."""
