"""Feed analyses. Each takes DataFrames and returns a DataFrame without writing to a sink."""
