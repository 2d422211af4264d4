"""Workload transforms, each a function from DataFrames to a DataFrame."""
