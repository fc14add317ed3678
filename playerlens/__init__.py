"""playerlens: online-game telemetry analytics on Spark.

Batch jobs and Structured Streaming queries over player events: flood
detection and blocking, chat masking, idle alerts, online-player and role
metrics, running activity counters, offline player reports, and the
ingest/publish/archive jobs around them. Every function takes and returns
DataFrames; the same operators serve batch backfills and streams.
"""

from playerlens.config import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
