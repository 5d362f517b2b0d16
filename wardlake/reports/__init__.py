"""Data quality checks and summary reports for sources, layers and scores."""
