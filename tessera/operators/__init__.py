"""DataFrame operators: filters, joins, nearest neighbours, hot spots, layout."""
