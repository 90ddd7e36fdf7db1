"""Column expressions: names, parsing, dates, exact arithmetic and geometry."""
