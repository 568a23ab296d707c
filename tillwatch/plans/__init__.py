"""End-to-end jobs that read sources, write a table and return the written data."""
