"""Column expressions for the text, numbers and dates of invoice lines. None of them uses a Python UDF."""
