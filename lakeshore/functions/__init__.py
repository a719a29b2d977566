"""Column functions: pure ``Column -> Column`` building blocks, all JVM-side."""

from lakeshore.functions.columns import (
    absolute, add_row_id, clock_millis, combine_timestamp, date_parts, duration_seconds, event_date, full_name,
    hour_bucket, null_text, random_bucket, round_bucket, speed, split_fields, strip_brackets, to_messages,
    unit_interval,
)

__all__ = [
    "absolute", "add_row_id", "clock_millis", "combine_timestamp", "date_parts", "duration_seconds",
    "event_date", "full_name", "hour_bucket", "null_text", "random_bucket", "round_bucket", "speed",
    "split_fields", "strip_brackets", "to_messages", "unit_interval",
]
