"""Generic DataFrame operators: filters, aggregations, keys, joins, checks, profiles."""
