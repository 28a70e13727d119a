"""Opening the survey tables with declared schemas, and writing results (JSON records, documents, versions)."""
