"""Models fitted on the cleaned table. Per-rep and per-reason values are kept as DataFrames."""
