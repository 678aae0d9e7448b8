"""Column expressions for codes, accounting periods and money, using built-in Spark functions."""
