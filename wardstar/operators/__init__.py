"""Warehouse operators: DataFrames in, DataFrames out."""
