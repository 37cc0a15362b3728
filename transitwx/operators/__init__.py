"""DataFrame to DataFrame operators: dedup, explode, joins, sinks, series."""
