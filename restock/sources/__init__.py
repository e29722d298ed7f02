"""Table schemas, readers and report writers."""
