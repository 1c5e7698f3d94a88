"""Structured Streaming versions of the batch cleaning, reporting and scoring jobs.

No stream uses a watermark: each row is counted once however late it arrives, so results are independent of batch
boundaries, arrival order and restarts. The trade-off is that state is retained for every key, in RocksDB.
"""
