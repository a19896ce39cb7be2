"""Reading cohorts from tables and CSV files, and publishing results."""
