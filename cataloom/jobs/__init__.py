"""Jobs that take DataFrames and write multiple outputs in a fixed order."""
