"""Reading and writing order tables, CSV exports and lookup tables."""
