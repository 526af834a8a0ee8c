"""Readers and writers for JSON Lines, CSV, the warehouse and tables maintained by jobs."""
