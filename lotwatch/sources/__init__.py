"""Data sources and sinks: table definitions, page snapshots and the table store."""
