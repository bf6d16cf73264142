"""Data sources and storage: table definitions, readers and the catalog namespace."""
