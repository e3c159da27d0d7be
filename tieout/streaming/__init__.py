"""Structured Streaming jobs over the change feed and source extracts.

Reconciliation must not drop late-arriving records, so no job sets a watermark and state is retained
indefinitely. That state is too large for the executors' state stores, so it is stored in Parquet tables,
which each micro-batch reads with pruning and joins without skew. Each job produces the same result regardless
of batch boundaries, arrival order or restarts.

All jobs take the same options. With a trigger ``interval`` such as "10 minutes" a job keeps running; without one it
processes the available input and returns its output table. ``files_per_batch`` limits the micro-batch size.
Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from tieout.streaming.alerts import stream_mismatch_alerts
from tieout.streaming.booking import stream_booking_match
from tieout.streaming.episodes import stream_mismatch_episodes
from tieout.streaming.extract_load import stream_extract_load
from tieout.streaming.feed_quality import stream_center_daily_quality
from tieout.streaming.open_mismatches import stream_open_mismatches

__all__ = [
    "stream_mismatch_alerts",
    "stream_center_daily_quality",
    "stream_open_mismatches",
    "stream_mismatch_episodes",
    "stream_booking_match",
    "stream_extract_load",
]
