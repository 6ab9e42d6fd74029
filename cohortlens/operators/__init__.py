"""DataFrame-to-DataFrame operators: staging, facts, marts, checks and analytics."""
