"""Column expressions for text, dates, URLs and CSV parsing, composed from built-in Spark functions."""
