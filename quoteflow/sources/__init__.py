"""Reading and writing tables: declared-schema readers, text logs, ingest jobs, saved reports, SQL views."""
