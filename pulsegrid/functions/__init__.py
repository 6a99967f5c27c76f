"""Column expressions: number parsing, validation, random sampling and model inference."""
