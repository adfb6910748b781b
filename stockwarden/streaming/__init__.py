"""Stored tables maintained by Structured Streaming from raw feeds (``sources.feeds.stream_feed``).

Rows can arrive weeks late and none may be dropped, so there are no watermarks. State is kept on
disk: in RocksDB for aggregations, and in stored tables where an update retracts an earlier one.
Results never depend on batch boundaries, arrival order or restarts.
"""
