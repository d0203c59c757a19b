"""Analyses of the silver and gold tables. Each takes DataFrames and returns a DataFrame."""
