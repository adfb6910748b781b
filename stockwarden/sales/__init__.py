"""Sales analytics: revenue, category breakdowns and order fulfillment."""
