"""I/O for Parquet tables, CSV extracts, log files, databases, versioned storage and PDFs."""
