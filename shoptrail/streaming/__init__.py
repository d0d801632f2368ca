"""Structured Streaming jobs that update tables as events arrive.

Results are exact regardless of input order and batching. No job uses a watermark, because a client
whose clock runs ahead would advance it and cause other users' events to be dropped. Small state is
kept in Spark's state store; state that grows with users or products is kept in Parquet tables.
"""
