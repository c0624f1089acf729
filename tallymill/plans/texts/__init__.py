"""Character-level compression and metrics for whole documents."""
