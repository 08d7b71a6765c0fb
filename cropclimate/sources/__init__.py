"""I/O for Parquet tables, spreadsheet files and HTTP requests."""
