"""Movie rating analytics: distributions, per-movie scores and similarity."""
