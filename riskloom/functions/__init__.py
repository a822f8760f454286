"""Scalar expression builders. Each takes and returns Spark SQL strings, so calls can be nested."""
