"""End-to-end queries over a folder of tables, and file-to-file jobs."""
