"""Column expressions: weeks, titles, strict text and JSON parsing, selectors and statistics."""
