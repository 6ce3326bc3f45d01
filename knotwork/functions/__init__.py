"""Column expressions for text, numbers, JSON, vectors, arrays, timestamps and sampling."""
