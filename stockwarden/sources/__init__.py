"""Raw feeds, CSV extracts and stored tables."""
