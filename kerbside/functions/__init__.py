"""Column expressions: plate and text normalization, date keys, money parsing,
JSON response fields and crop geometry.  All are native Spark expressions."""
