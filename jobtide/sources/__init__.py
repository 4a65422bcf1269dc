"""Data sources and sinks: table definitions, scratch directories and the table store."""
