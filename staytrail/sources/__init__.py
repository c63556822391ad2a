"""Readers and writers for Parquet folders, versioned table sets and relational databases."""
