"""Input profiling to detect data quality issues and skew before running large jobs."""
