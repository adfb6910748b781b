"""Data quality checks and control totals for a build. Failures are returned as rows, never raised."""
