"""Jobs over a folder of tables: read-only jobs (``batch``), jobs that write (``jobs``), SQL reports."""
