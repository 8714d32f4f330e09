"""Feed schemas and parsers that convert messages and files to batch or streaming DataFrames."""
