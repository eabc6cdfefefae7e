"""Models trained and applied as Spark jobs."""
