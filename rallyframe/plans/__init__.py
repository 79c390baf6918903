"""End-to-end jobs that process DataFrames or input directories and write their results."""
