"""Column expressions used inside the jobs: pricing, time labels and ranges, log formats."""
