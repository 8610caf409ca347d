"""I/O for CSV exports, tables, small text files and scratch storage."""
