"""The analyses, as functions from DataFrames and parameters to DataFrames."""
