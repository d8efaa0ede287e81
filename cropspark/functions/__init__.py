"""Column expressions: numbers, bands, masking, semi-structured values and times."""
