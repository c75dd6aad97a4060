"""The analyses: plain functions from DataFrames to lazy DataFrames."""
