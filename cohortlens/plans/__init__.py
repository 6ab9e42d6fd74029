"""Composed builds: the warehouse, its publication, and runnable jobs."""
