"""Sources and sinks: source tables, landed files, bronze ingestion, table storage."""
