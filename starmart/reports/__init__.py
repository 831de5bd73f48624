"""Revenue, customer and product reports. Each takes DataFrames and returns a DataFrame."""
