"""Column expressions: calendar dates, numeric hygiene and agronomic indices."""
