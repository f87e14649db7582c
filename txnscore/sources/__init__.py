"""I/O for input tables, CSV deliveries, published tables, the run log and scratch storage."""
