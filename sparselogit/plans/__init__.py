"""Jobs: each function takes (spark, data_dir) and returns a DataFrame."""
