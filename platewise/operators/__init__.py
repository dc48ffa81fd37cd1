"""DataFrame -> DataFrame operators: snapshots, conforming, joins, reports."""
