"""Column-level building blocks: event schemas, bucket formulas and SQL helpers."""
