"""Readers for the data lake, Parquet and text extracts, manually maintained lookup tables and file listings."""
