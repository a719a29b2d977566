"""Reference SQL (DuckDB dialect) for decoded trip messages and what is built on them.

Casts are guarded by full-match patterns because DuckDB reads '1.5' as the
integer 2 and accepts one-digit clock fields, where the decoder yields NULL.
"""

from lakeshore.plans.trips_sql import TRIPS_UTC


def _int(x: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {kind}) END"


def _ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def _dbl(x: str) -> str:
    return f"TRY_CAST({x} AS DOUBLE)"


DECODED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT sequenceNumber, enqueuedTime AT TIME ZONE 'UTC' AS enqueuedTime,
         list_transform(string_split(replace(replace(decode(body), '[', ''), ']', ''), ','),
                        lambda x: nullif(x, 'null')) AS g
  FROM trip_messages)
SELECT sequenceNumber, enqueuedTime,
       g[1] AS VendorID,
       {_ts('g[2]')} AS tpep_pickup_datetime,
       {_ts('g[3]')} AS tpep_dropoff_datetime,
       {_int('g[4]')} AS passenger_count,
       {_dbl('g[5]')} AS trip_distance,
       g[6] AS RatecodeID,
       g[7] AS store_and_fwd_flag,
       g[8] AS PULocationID,
       g[9] AS DOLocationID,
       g[10] AS payment_type,
       {_dbl('g[11]')} AS fare_amount,
       {_dbl('g[12]')} AS extra,
       {_dbl('g[13]')} AS mta_tax,
       {_dbl('g[14]')} AS tip_amount,
       {_dbl('g[15]')} AS tolls_amount,
       {_dbl('g[16]')} AS improvement_surcharge,
       {_dbl('g[17]')} AS total_amount
FROM m
"""

_AMOUNTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
            "total_amount"]
_CORRECTED = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
              "payment_type"] + _AMOUNTS
_KEYS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"]
_KEY_MATCH = " AND ".join(f"t.{k} = s.{k}" for k in _KEYS)
_KEY_PRESENT = " AND ".join(f"{k} IS NOT NULL" for k in _KEYS)

TRIPS_MERGE_CORRECTIONS_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL}),
src AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
         store_and_fwd_flag, {_int('PULocationID', 'BIGINT')} AS PULocationID,
         {_int('DOLocationID', 'BIGINT')} AS DOLocationID, {_int('payment_type')} AS payment_type,
         {", ".join(_AMOUNTS)}, enqueuedTime, sequenceNumber
  FROM dec),
latest AS (
  SELECT * FROM src WHERE {_KEY_PRESENT}
  QUALIFY row_number() OVER (PARTITION BY {", ".join(_KEYS)} ORDER BY enqueuedTime DESC, sequenceNumber DESC) = 1),
upd AS (
  SELECT t.tripID, t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime,
         {", ".join(f"CASE WHEN s.present THEN s.{c} ELSE t.{c} END AS {c}" for c in ["passenger_count"])},
         t.trip_distance,
         {", ".join(f"CASE WHEN s.present THEN s.{c} ELSE t.{c} END AS {c}" for c in _CORRECTED[1:])}
  FROM {TRIPS_UTC} t LEFT JOIN (SELECT *, true AS present FROM latest) s ON {_KEY_MATCH}),
ins AS (
  SELECT * FROM latest s WHERE NOT EXISTS (SELECT 1 FROM {TRIPS_UTC} t WHERE {_KEY_MATCH})
  UNION ALL
  SELECT * FROM src WHERE NOT ({_KEY_PRESENT}))
SELECT * FROM upd
UNION ALL
SELECT CAST(NULL AS BIGINT) AS tripID, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       {", ".join(_AMOUNTS)}
FROM ins
"""

STREAM_PASSENGERS_BY_LOCATION_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT PULocationID, CAST(sum(passenger_count) AS BIGINT) AS passenger_count FROM dec GROUP BY PULocationID
ORDER BY passenger_count DESC NULLS LAST
"""

STREAM_VENDOR_AVG_TOTAL_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT VendorID, avg(total_amount) AS avg_amount FROM dec GROUP BY VendorID ORDER BY avg_amount DESC NULLS LAST
"""

STREAM_PAYMENT_TOTALS_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT payment_type, sum(total_amount) AS total_amount, CAST(count(payment_type) AS BIGINT) AS payments
FROM dec GROUP BY payment_type
"""

STREAM_VENDOR_DAILY_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(sum(passenger_count) AS BIGINT) AS total_passenger, sum(trip_distance) AS total_distance,
       sum(total_amount) AS total_amount
FROM dec GROUP BY VendorID, CAST(tpep_pickup_datetime AS DATE) ORDER BY date NULLS FIRST
"""

STREAM_ROUTE_TRAFFIC_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT PULocationID, DOLocationID, CAST(tpep_pickup_datetime AS DATE) AS date,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(passenger_count) AS BIGINT) AS passenger_count,
       CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM dec GROUP BY PULocationID, DOLocationID, CAST(tpep_pickup_datetime AS DATE)
"""

STREAM_WINDOWED_PASSENGERS_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL}),
w AS (SELECT PULocationID, time_bucket(INTERVAL '10 seconds', tpep_pickup_datetime) AS start, passenger_count
      FROM dec WHERE tpep_pickup_datetime IS NOT NULL)
SELECT PULocationID, start, start + INTERVAL '10 seconds' AS "end",
       CAST(sum(passenger_count) AS BIGINT) AS passenger_count
FROM w GROUP BY PULocationID, start ORDER BY start DESC, passenger_count DESC NULLS LAST
"""

STREAM_ZONE_LOOKUP_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT d.sequenceNumber, d.PULocationID, d.DOLocationID,
       pu.Borough AS PUBorough, pu.Zone AS PUZone, pu.service_zone AS PUService_Zone,
       dz.Borough AS DOBorough, dz.Zone AS DOZone, dz.service_zone AS DOService_Zone,
       d.passenger_count, d.total_amount
FROM dec d JOIN taxi_zones pu ON pu.LocationID = d.PULocationID
JOIN taxi_zones dz ON dz.LocationID = d.DOLocationID
"""

STREAM_LIVE_TABLE_SQL = f"""
WITH dec AS ({DECODED_MESSAGES_SQL})
SELECT PULocationID, CAST(sum(passenger_count) AS BIGINT) AS passenger_count FROM dec GROUP BY PULocationID
"""

STREAM_TABLE_COPY_SQL = f"""
SELECT tripID, VendorID, tpep_pickup_datetime, PULocationID, total_amount FROM {TRIPS_UTC}
"""

# Place of each field that is not text.
_TYPED = {2: "tpep_pickup_datetime", 3: "tpep_dropoff_datetime", 4: "passenger_count", 5: "trip_distance",
          **{11 + i: name for i, name in enumerate(_AMOUNTS)}}
_UNREADABLE = " OR ".join(f"(d.{name} IS NULL AND x.g[{place}] <> 'null')" for place, name in _TYPED.items())

STREAM_TRIP_LOAD_SQL = f"""
WITH x AS (SELECT DISTINCT sequenceNumber, body, string_split(replace(replace(decode(body), '[', ''), ']', ''), ',') AS g
           FROM trip_messages),
dec AS ({DECODED_MESSAGES_SQL}),
d AS (SELECT DISTINCT * FROM dec),
r AS (SELECT d.*, CASE WHEN x.body IS NULL THEN 'no_body' WHEN len(x.g) <> 17 THEN 'field_count'
                       WHEN {_UNREADABLE} THEN 'unreadable' END AS reason
      FROM d JOIN x USING (sequenceNumber))
SELECT sequenceNumber, enqueuedTime, reason, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, {", ".join(_AMOUNTS)}
FROM r WHERE reason IS NULL
UNION ALL
SELECT sequenceNumber, enqueuedTime, reason, {", ".join(["NULL"] * 17)} FROM r WHERE reason IS NOT NULL
"""
