"""Data sources and sinks: source tables, the data lake, CSV files and databases."""
