"""DataFrame operators: filters, aggregates, joins, rankings, checks and models."""
