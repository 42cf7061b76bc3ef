"""Column expressions for timestamps, numbers, file names, JSON and Vietnamese text."""
