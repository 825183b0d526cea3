"""Column expressions for text, dates, numbers, paths and Markdown."""
