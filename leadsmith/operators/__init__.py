"""DataFrame operators. Each takes DataFrames and column lists and has no input or output path of its own."""
