"""DataFrame-to-DataFrame operators: cleaning, joins, aggregations, ranking."""
