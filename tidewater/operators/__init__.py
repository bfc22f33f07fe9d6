"""Relational building blocks over DataFrames; keys and column names are parameters."""
