"""One callable per named result; each takes (spark, data_dir) and returns a DataFrame."""
