"""Reports on a feed and its zones. Each report takes DataFrames and returns a DataFrame."""
