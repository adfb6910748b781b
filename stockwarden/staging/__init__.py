"""The clean layer: cast, deduplicate and validate raw feeds. Invalid rows are flagged and retained."""
