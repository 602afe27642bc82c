"""Writers for topics, upsert logs, relational tables and quarantine tables."""
