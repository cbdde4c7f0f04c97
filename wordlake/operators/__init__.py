"""DataFrame operators: counting and ranking, events, ingest, joins, version neighbours, heavy hitters."""
