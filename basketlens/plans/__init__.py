"""Queries and jobs, each a function from DataFrames (or a data folder) to a DataFrame."""
