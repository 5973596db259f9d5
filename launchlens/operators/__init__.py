"""The core transformations, from report text to cohorts. Each maps DataFrames to a DataFrame."""
