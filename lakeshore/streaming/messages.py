"""Decoding of trip messages.

A message body is UTF-8 text ``[v1,...,v17]``: the trip's fields in a fixed
order, missing values written as ``null``, no quoting. Decoding is one
stateless projection, so the same function serves a batch read of the
message log and a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.columns import split_text, strip_brackets, typed_fields
from lakeshore.sources.schemas import MESSAGE_FIELDS

DECODED_COLUMNS = ["sequenceNumber", "enqueuedTime"] + [name for name, _ in MESSAGE_FIELDS]


def decode_trip_messages(messages: DataFrame, carry: list[str] = ("sequenceNumber", "enqueuedTime"),
                         body: str = "body") -> DataFrame:
    """Body bytes to seventeen typed trip fields; unreadable values become NULL, never an error.

    The body is split once, in a projection of its own, and the fields are
    typed from that array. ``body`` names the payload column (``value`` for a
    Kafka source), and ``carry`` the delivery columns kept beside the fields.
    """
    parts = split_text(strip_brackets(F.col(body).cast("string")), ",")
    return (messages.select(*carry, parts.alias("_fields"))
            .select(*carry, *typed_fields("_fields", MESSAGE_FIELDS)))


def trips_from_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages typed like the trip table (zone and payment ids read as integers)."""
    return decoded.withColumns({
        "PULocationID": F.col("PULocationID").try_cast("bigint"),
        "DOLocationID": F.col("DOLocationID").try_cast("bigint"),
        "payment_type": F.col("payment_type").try_cast("int"),
    })
