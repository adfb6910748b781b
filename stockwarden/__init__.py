"""Supply-chain analytics on Spark: build stock, risk and reorder tables from raw operational extracts."""

__version__ = "0.1.0"
