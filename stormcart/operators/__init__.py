"""DataFrame-to-DataFrame operators: cleaning, weather, geography, keys, joins, star, analytics."""
