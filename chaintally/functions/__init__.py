"""Column builders. Each takes the name of a column, or SQL text, and stays inside generated code."""
