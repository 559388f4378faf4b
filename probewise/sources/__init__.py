"""Reading stored tables, raw scan files and delimited exports."""
