"""Table schemas, readers and lake writers."""
