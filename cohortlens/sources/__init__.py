"""Reading, loading and publishing tables."""
