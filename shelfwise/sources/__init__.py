"""Data I/O: explicit schemas, CSV and text files, versioned outputs and named tables."""
