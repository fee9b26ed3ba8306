"""Structured Streaming over arriving trips: deduplicated ingest and running totals."""

from ridepulse.streaming.trips import (
    city_month_counts,
    ingest_trips,
    run_to_completion,
    trip_stream,
    write_running_totals,
    write_target_progress,
)

__all__ = ["city_month_counts", "ingest_trips", "run_to_completion", "trip_stream", "write_running_totals",
           "write_target_progress"]
