"""File-based jobs: ingest an export, train, rank, and merge subsequent exports."""
