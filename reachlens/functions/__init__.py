"""Column expressions shared by the report and ingestion jobs."""
