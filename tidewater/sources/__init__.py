"""Readers for landed topics, relational snapshots, change logs and upsert logs."""
