"""Sinks: NDJSON landing, dictionary snapshots, register versions, serving table, JDBC."""
