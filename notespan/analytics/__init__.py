"""Analyses of the extracted findings. Each takes DataFrames and returns a DataFrame."""
