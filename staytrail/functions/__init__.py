"""Scalar helpers: column expressions for parsing raw log values, and numeric utilities."""
