"""Reference SQL (DuckDB dialect) for the modelling queries that SQL can state exactly."""

_P = "(tpep_pickup_datetime AT TIME ZONE 'UTC')"

TRIP_FEATURES_SQL = f"""
WITH b AS (
  SELECT tripID,
         CAST(floor(epoch(tpep_dropoff_datetime)) AS BIGINT) AS dropoff,
         trip_distance, PULocationID, DOLocationID,
         CASE WHEN regexp_full_match(trim(RatecodeID), '[+-]?[0-9]+') THEN TRY_CAST(trim(RatecodeID) AS INTEGER) END
           AS RatecodeID,
         store_and_fwd_flag, payment_type, fare_amount AS fare, extra,
         CAST(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) AS BIGINT) AS duration,
         CAST(hour({_P}) AS INTEGER) AS pickup_hour,
         CAST(dayofweek({_P}) + 1 AS INTEGER) AS pickup_day,
         CAST(day({_P}) AS INTEGER) AS pickup_day_month,
         CAST(minute({_P}) AS INTEGER) AS pickup_minute,
         CAST(week({_P}) AS INTEGER) AS pickup_week,
         CAST(month({_P}) AS INTEGER) AS pickup_month
  FROM trips)
SELECT * FROM b WHERE fare > 0 AND duration > 0 AND fare < 30000
"""

_CORR_COLUMNS = ["dropoff", "trip_distance", "PULocationID", "DOLocationID", "RatecodeID", "payment_type", "fare",
                 "extra", "duration", "pickup_hour", "pickup_day", "pickup_day_month", "pickup_minute",
                 "pickup_week", "pickup_month"]


def _corr(c: str) -> str:
    y, x = "CAST(duration AS DOUBLE)", f"CAST({c} AS DOUBLE)"
    return (f"SELECT '{c}' AS column_name, regr_sxy({y}, {x}) / "
            f"nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0) AS correlation FROM f")


DURATION_CORRELATIONS_SQL = (f"WITH f AS ({TRIP_FEATURES_SQL})\nSELECT * FROM (\n"
                             + "\nUNION ALL\n".join(_corr(c) for c in _CORR_COLUMNS)
                             + "\n) ORDER BY correlation DESC NULLS LAST")


def _index(col: str, name: str) -> str:
    return (f"{name} AS (SELECT v, row_number() OVER (ORDER BY n DESC, v) - 1 AS idx FROM "
            f"(SELECT CAST({col} AS VARCHAR) AS v, count(*) AS n FROM f WHERE {col} IS NOT NULL GROUP BY 1))")


CATEGORY_INDEX_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
{_index('PULocationID', 'pu')},
{_index('DOLocationID', 'dz')},
{_index('RatecodeID', 'rc')},
{_index('store_and_fwd_flag', 'sf')}
SELECT f.tripID,
       CAST(coalesce(pu.idx, (SELECT count(*) FROM pu)) AS DOUBLE) AS PUid,
       CAST(coalesce(dz.idx, (SELECT count(*) FROM dz)) AS DOUBLE) AS DOid,
       CAST(coalesce(rc.idx, (SELECT count(*) FROM rc)) AS DOUBLE) AS Ratecode,
       CAST(coalesce(sf.idx, (SELECT count(*) FROM sf)) AS DOUBLE) AS storeFlag
FROM f
LEFT JOIN pu ON pu.v = CAST(f.PULocationID AS VARCHAR)
LEFT JOIN dz ON dz.v = CAST(f.DOLocationID AS VARCHAR)
LEFT JOIN rc ON rc.v = CAST(f.RatecodeID AS VARCHAR)
LEFT JOIN sf ON sf.v = f.store_and_fwd_flag
"""

DURATION_LABEL_RANK_SQL = f"""
WITH f AS ({TRIP_FEATURES_SQL}),
{_index('duration', 'd')}
SELECT f.tripID, f.duration, CAST(d.idx AS DOUBLE) AS actuals
FROM f JOIN d ON d.v = CAST(f.duration AS VARCHAR)
"""
