"""Model-ready trip rows, feature statistics, category indexes and repeatable splits."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.relational import rank_rows
from lakeshore.functions import duration_seconds, unit_interval

FEATURE_COLUMNS = ["tripID", "dropoff", "trip_distance", "PULocationID", "DOLocationID", "RatecodeID",
                   "store_and_fwd_flag", "payment_type", "fare", "extra", "duration", "pickup_hour", "pickup_day",
                   "pickup_day_month", "pickup_minute", "pickup_week", "pickup_month"]


def trip_features(trips: DataFrame, max_fare: float = 30000) -> DataFrame:
    """Typed rows, duration in seconds, six calendar parts of the pickup, and the validity filter.

    Kept: ``fare > 0 and duration > 0 and fare < max_fare``; a NULL in any
    of them drops the row. ``RatecodeID`` is read as an integer (NULL if not
    one); ``pickup_day`` is the day of week (Sunday = 1), ``pickup_week``
    the ISO week.
    """
    pickup = F.col("tpep_pickup_datetime")
    types = dict(trips.dtypes)

    def as_type(c: str, kind: str):
        # Ids arriving as text (from messages) are read as integers; anything else becomes NULL.
        col = F.col(c)
        return (col.try_cast(kind) if types.get(c) == "string" else col.cast(kind)).alias(c)

    rows = trips.select(
        "tripID",
        F.unix_timestamp("tpep_dropoff_datetime").alias("dropoff"),
        "trip_distance",
        as_type("PULocationID", "bigint"),
        as_type("DOLocationID", "bigint"),
        F.col("RatecodeID").cast("string").try_cast("int").alias("RatecodeID"),
        "store_and_fwd_flag",
        as_type("payment_type", "int"),
        F.col("fare_amount").alias("fare"),
        "extra",
        duration_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration"),
        F.hour(pickup).alias("pickup_hour"),
        F.dayofweek(pickup).alias("pickup_day"),
        F.dayofmonth(pickup).alias("pickup_day_month"),
        F.minute(pickup).alias("pickup_minute"),
        F.weekofyear(pickup).alias("pickup_week"),
        F.month(pickup).alias("pickup_month"),
    )
    keep = (F.col("fare") > 0) & (F.col("duration") > 0) & (F.col("fare") < F.lit(max_fare))
    return rows.filter(F.coalesce(keep, F.lit(False)))


def correlations(df: DataFrame, target: str, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of each numeric column with ``target``, one row per column, strongest positive first.

    One pass: the centred sums come from ``regr_sxy``/``regr_sxx``/``regr_syy``
    (numerically stable, NULL pairs skipped); a constant side or fewer than
    two pairs gives NULL instead of a division error.
    """
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
    columns = columns or [c for c, t in df.dtypes if t in numeric and c != "tripID"]
    y = F.col(target).cast("double")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        aggs.append(F.try_divide(F.regr_sxy(y, x), F.when(denom > 0, denom)).alias(f"_r{i}"))
    pairs = ", ".join(f"'{c}', _r{i}" for i, c in enumerate(columns))
    rows = df.agg(*aggs).selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, correlation)")
    return rows.orderBy(F.col("correlation").desc_nulls_last())


CATEGORY_OUTPUTS = {"PULocationID": "PUid", "DOLocationID": "DOid", "RatecodeID": "Ratecode",
                    "store_and_fwd_flag": "storeFlag"}


def category_indexer(columns: dict[str, str] = CATEGORY_OUTPUTS) -> StringIndexer:
    """Index text (or numbers read as decimal text) by descending frequency, ties by text.

    NULL and values unseen when fitting get the index after the last label.
    """
    return StringIndexer(inputCols=list(columns), outputCols=list(columns.values()),
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def index_categories(df: DataFrame, columns: dict[str, str] = CATEGORY_OUTPUTS) -> DataFrame:
    """The four category indexes of each trip (fitted in one pass over the rows)."""
    model = category_indexer(columns).fit(df)
    return model.transform(df).select("tripID", *columns.values())


def index_label(df: DataFrame, column: str = "duration", name: str = "actuals") -> DataFrame:
    """Replace a label by its frequency rank (0 = most frequent value; ties by text).

    The ranks are a table that is joined back, since a label may have as many
    values as there are rows. NULL gets the rank after the last value.
    """
    values = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(
        F.count(F.lit(1)).alias("_n"))
    ranked = rank_rows(values, [F.col("_n").desc(), F.col("_value").cast("string")], "_rank")
    place = F.coalesce(F.col("_rank") - 1, F.lit(ranked.count())).cast("double")
    return df.join(ranked, df[column] == ranked["_value"], "left").select("tripID", column, place.alias(name))


def split_label(key: str = "tripID", weights: tuple[float, ...] = (0.7, 0.3),
                names: tuple[str, ...] = ("train", "test"), seed: int = 42):
    """Set name of a row, decided by a hash of its key and the seed alone.

    Reruns and any partitioning give the same split; the sets are disjoint
    and cover every row.
    """
    total = float(sum(weights))
    u = unit_interval(key, seed)
    edge, expr = 0.0, None
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def split(df: DataFrame, weights: tuple[float, ...] = (0.7, 0.3), seed: int = 42,
          key: str = "tripID") -> list[DataFrame]:
    """The frame cut into disjoint sets by ``split_label`` weights, one frame per weight."""
    labelled = df.withColumn("_set", split_label(key, weights, tuple(str(i) for i in range(len(weights))), seed))
    return [labelled.filter(F.col("_set") == str(i)).drop("_set") for i in range(len(weights))]
