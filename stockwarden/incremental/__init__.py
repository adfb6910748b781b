"""Incrementally update stored tables from deliveries (batches of raw rows) that may be late, replayed or interrupted.

Each delivery's name is recorded with its commit, so deliveries that were already applied are skipped.
"""
