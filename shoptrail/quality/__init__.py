"""Data quality checks for each layer. Checks never modify the data they inspect."""
