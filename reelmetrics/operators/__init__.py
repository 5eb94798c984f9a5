"""DataFrame-to-DataFrame operators: deduplication, curation, joins, reports, analytics."""
