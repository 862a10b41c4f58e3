"""Spark SQL expression builders. Each takes and returns SQL strings."""
