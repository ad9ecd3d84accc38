"""Data I/O: explicit schemas, CSV files, versioned output folders and stored tables."""
