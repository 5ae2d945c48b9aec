"""Named jobs. Each takes (spark, data_dir) with the raw tables and returns a DataFrame."""
