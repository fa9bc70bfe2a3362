"""Structured Streaming jobs over landed customer files: exactly-once ingest
into the partitioned detail table, continuously updated city statistics, with or
without the files that a later try replaces, and per-drop-date counts that close two days after the day."""

from lakesmith.streaming.ingest import start_city_stats, start_drop_ingest
from lakesmith.streaming.retries import start_corrected_city_stats
from lakesmith.streaming.watermark import read_daily_counts, start_daily_counts

__all__ = ["read_daily_counts", "start_city_stats", "start_corrected_city_stats", "start_daily_counts", "start_drop_ingest"]
