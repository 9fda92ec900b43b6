"""Skew-resistant DataFrame operations that Spark does not provide."""
