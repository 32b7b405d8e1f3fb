"""Table readers with declared schemas, validation and landing jobs."""
