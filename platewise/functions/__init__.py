"""Column expressions: CSV text parsing, time of day, export instants, measures."""
