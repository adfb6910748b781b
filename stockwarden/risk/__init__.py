"""Stockout projections, revenue at risk and reorder recommendations."""
