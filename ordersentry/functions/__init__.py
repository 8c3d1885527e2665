"""Scalar helpers that return Spark SQL expression strings."""
