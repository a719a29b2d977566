"""Scalar column expressions.

Each function returns a native Spark ``Column`` so it stays inside whole-stage
code generation. Every parse uses the ``try_`` form: bad input gives NULL and
never fails a job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(name) -> Column:
    """``forename surname`` from a name struct, as stored; NULL if either part is NULL."""
    name = _col(name)
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def combine_timestamp(date, time, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """A date and a clock-time text read together as one UTC timestamp.

    NULL when either part is NULL or the text is not a valid clock time.
    """
    text = F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(" "), _col(time))
    return F.try_to_timestamp(text, F.lit(fmt))


def date_parts(ts, prefix: str = "pickup_") -> dict[str, Column]:
    """Calendar and clock parts of a timestamp (Sunday = 1; ISO 8601 week)."""
    ts = _col(ts)
    return {
        f"{prefix}hour": F.hour(ts),
        f"{prefix}minute": F.minute(ts),
        f"{prefix}day_of_week": F.dayofweek(ts),
        f"{prefix}day_of_month": F.dayofmonth(ts),
        f"{prefix}week": F.weekofyear(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}year": F.year(ts),
        f"{prefix}quarter": F.quarter(ts),
    }


def hour_bucket(ts, width: int = 4, labels: list[str] | None = None) -> Column:
    """Label of the half-open band of ``width`` hours holding the time of day.

    Bands are ``0to4``, ``4to8``, ... by default; ``labels`` gives one label per
    band instead. NULL time gives NULL.
    """
    if 24 % width:
        raise ValueError("width must divide 24")
    band = F.floor(F.hour(_col(ts)) / F.lit(width)).cast("int")
    if labels is None:
        start = band * F.lit(width)
        return F.concat(start.cast("string"), F.lit("to"), (start + F.lit(width)).cast("string"))
    if len(labels) != 24 // width:
        raise ValueError("one label per band is required")
    expr = None
    for i, label in enumerate(labels):
        expr = (F.when(band == i, F.lit(label)) if expr is None else expr.when(band == i, F.lit(label)))
    return expr


def duration_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when the clock runs back)."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def speed(distance, seconds) -> Column:
    """Distance per hour; NULL for a zero or NULL duration."""
    return F.try_divide(_col(distance), _col(seconds).cast("double") / F.lit(3600.0))


def event_date(ts) -> Column:
    """Calendar date (UTC) of a timestamp, or of epoch seconds."""
    return F.to_date(_col(ts).cast("timestamp"))


def absolute(c) -> Column:
    """Absolute value (negative totals, such as refunds, turned positive)."""
    return F.abs(_col(c))


def round_bucket(value, width: int = 100) -> Column:
    """``value / width`` rounded to a whole number, halves up."""
    return F.round(_col(value) / F.lit(float(width)), 0)


def clock_millis(text) -> Column:
    """Milliseconds of a lap or stop time written ``m:ss.SSS`` or ``ss.SSS``; anything else is NULL."""
    pattern = r"^(?:(\d+):)?(\d{1,2})\.(\d{3})$"
    text = _col(text)
    ok = text.rlike(pattern)
    minutes = F.coalesce(F.regexp_extract(text, pattern, 1).try_cast("long"), F.lit(0))
    seconds = F.regexp_extract(text, pattern, 2).try_cast("long")
    millis = F.regexp_extract(text, pattern, 3).try_cast("long")
    return F.when(ok, minutes * 60000 + seconds * 1000 + millis)


def strip_brackets(text) -> Column:
    """Remove every ``[`` and ``]``; NULL stays NULL."""
    return F.translate(_col(text), "[]", "")


def null_text(text, marker: str = "null") -> Column:
    """The text, or NULL when it is the missing-value marker."""
    return F.nullif(_col(text), F.lit(marker))


def _typed(text: Column, kind: str, ts_format: str) -> Column:
    if kind == "string":
        return text
    if kind == "timestamp":
        return F.try_to_timestamp(text, F.lit(ts_format))
    return text.try_cast(kind)


def split_text(text, sep: str = ",") -> Column:
    """Delimited text as an array of fields (the separator is a plain character)."""
    return F.split(_col(text), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1)


def typed_fields(parts, fields: list[tuple[str, str]], missing: str = "null",
                 ts_format: str = TIMESTAMP_FORMAT) -> list[Column]:
    """Typed columns, one per ``(name, type)``, from an array of text fields.

    A missing field or the ``missing`` marker gives NULL; unreadable numbers
    and times give NULL. Fields past the declared ones are ignored.
    """
    parts = _col(parts)
    return [_typed(null_text(F.get(parts, i), missing), kind, ts_format).alias(name)
            for i, (name, kind) in enumerate(fields)]


def split_fields(text, fields: list[tuple[str, str]], sep: str = ",", missing: str = "null",
                 ts_format: str = TIMESTAMP_FORMAT) -> list[Column]:
    """Split delimited text into typed columns in one expression per field.

    Use ``split_text`` in a projection of its own, then ``typed_fields``, when
    the text is long: the split then runs once per row instead of per field.
    """
    return typed_fields(split_text(text, sep), fields, missing, ts_format)


def random_bucket(key, n: int = 100, seed: int = 5) -> Column:
    """Pseudo-random integer in ``[0, n)`` that depends only on the key and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), _col(key)), F.lit(n)).cast("int")


def unit_interval(key, seed: int = 0) -> Column:
    """Pseudo-random double in ``[0, 1)`` that depends only on the key and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), _col(key)), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def to_messages(df: DataFrame, name: str = "body") -> Column:
    """Each row as JSON text; NULL fields are left out, timestamps are ISO 8601."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}
                     ).alias(name)


def add_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique, non-consecutive 64-bit id per row."""
    return df.withColumn(name, F.monotonically_increasing_id())
