"""Structured Streaming jobs over landed extract lines."""

from benefitscope.streaming.ingest import (
    alert_table,
    extract_stream,
    ingest_lines,
    landed_lines,
    late_application_counts,
    raise_fraud_alerts,
    track_late_applications,
)
from benefitscope.streaming.status_counts import current_counts, track_status_counts
from benefitscope.streaming.weekly import publish_weekly_applications, published_weeks

__all__ = [
    "alert_table", "current_counts", "extract_stream", "ingest_lines", "landed_lines", "late_application_counts",
    "publish_weekly_applications", "published_weeks", "raise_fraud_alerts", "track_late_applications", "track_status_counts",
]
