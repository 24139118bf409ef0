"""Column expressions for JSON text, CSV text and their field values."""
