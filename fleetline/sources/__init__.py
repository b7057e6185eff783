"""Sources: stored tables, landed NDJSON, dictionary documents and recorded API pages."""
