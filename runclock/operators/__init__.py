"""Transformations from DataFrames, event logs and profiles to DataFrames."""
