"""Transformations that take DataFrames or a star schema and return DataFrames."""
