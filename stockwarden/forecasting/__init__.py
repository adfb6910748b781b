"""Demand history and forecasting. Sales are pre-aggregated by day, so group size is bounded by the date range."""
