"""Readers and writers for CSV source files, Parquet inputs, stored tables and scratch space."""
