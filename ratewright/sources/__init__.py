"""Data I/O: schemas, CSV ingestion, table storage and exports."""
