"""Change data sources: tables of string columns, and encrypted, compressed CSV files."""
