"""Bronze inputs: declared schemas, readers and the landing jobs."""
