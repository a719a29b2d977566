"""Reference SQL (DuckDB dialect) stating what the taxi-trip jobs return.

Timestamps are converted to UTC wall time with ``AT TIME ZONE 'UTC'`` so the
answers do not depend on the session's time zone.
"""

_PICKUP = "(tpep_pickup_datetime AT TIME ZONE 'UTC')"

# The trip table with its two times as UTC wall-clock timestamps.
TRIPS_UTC = ("(SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime, "
             "tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime) FROM trips)")
_DROPOFF = "(tpep_dropoff_datetime AT TIME ZONE 'UTC')"

TRIPS_CLEAN_SQL = f"""
WITH m AS (SELECT avg(fare_amount) AS m FROM trips WHERE fare_amount > 0 AND fare_amount <= 100),
f AS (SELECT t.* REPLACE (CASE WHEN fare_amount > 100 THEN m.m ELSE fare_amount END AS fare_amount)
      FROM {TRIPS_UTC} t, m)
SELECT tripID, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS total_amount
FROM f
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND passenger_count IS NOT NULL AND passenger_count <> 0
"""

TRIPS_CLEAN_RECONCILE_SQL = """
WITH r AS (
  SELECT CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_time'
              WHEN passenger_count = 0 THEN 'zero_passengers'
              WHEN passenger_count IS NULL THEN 'null_passengers'
              ELSE 'clean' END AS reason
  FROM trips)
SELECT v.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM (VALUES ('null_time'), ('zero_passengers'), ('null_passengers'), ('clean')) v(reason)
LEFT JOIN r ON r.reason = v.reason
GROUP BY v.reason
"""

NULL_TIME_TRIPS_SQL = f"""
SELECT tripID, tpep_pickup_datetime, tpep_dropoff_datetime FROM {TRIPS_UTC}
WHERE tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
"""

ZERO_PASSENGER_SPLIT_SQL = """
SELECT tripID, passenger_count, CASE WHEN passenger_count = 0 THEN 'zero' ELSE 'nonzero' END AS side
FROM trips WHERE passenger_count IS NOT NULL
"""

FARE_OUTLIER_REPAIR_SQL = """
WITH m AS (SELECT avg(fare_amount) AS m FROM trips WHERE fare_amount <= 100)
SELECT tripID, fare_amount, CASE WHEN fare_amount > 100 THEN m.m ELSE fare_amount END AS repaired_fare
FROM trips, m
"""

TOTAL_RECOMPUTE_SQL = """
SELECT tripID, total_amount,
       fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge AS recomputed_total
FROM trips
"""

TRIP_DATE_PARTS_SQL = f"""
SELECT tripID,
       CAST(hour({_PICKUP}) AS INTEGER) AS pickup_hour,
       CAST(minute({_PICKUP}) AS INTEGER) AS pickup_minute,
       CAST(dayofweek({_PICKUP}) + 1 AS INTEGER) AS pickup_day_of_week,
       CAST(day({_PICKUP}) AS INTEGER) AS pickup_day_of_month,
       CAST(week({_PICKUP}) AS INTEGER) AS pickup_week,
       CAST(month({_PICKUP}) AS INTEGER) AS pickup_month,
       CAST(year({_PICKUP}) AS INTEGER) AS pickup_year,
       CAST(quarter({_PICKUP}) AS INTEGER) AS pickup_quarter
FROM trips
"""

TRIPS_BY_HOUR_BUCKET_SQL = f"""
SELECT CAST(hour({_PICKUP}) // 4 * 4 AS VARCHAR) || 'to' || CAST(hour({_PICKUP}) // 4 * 4 + 4 AS VARCHAR)
         AS hour_bucket,
       CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY 1
"""

TRIP_SPEED_SQL = f"""
WITH d AS (
  SELECT tripID, trip_distance,
         CAST(floor(epoch({_DROPOFF})) - floor(epoch({_PICKUP})) AS BIGINT) AS duration_seconds
  FROM trips)
SELECT tripID, duration_seconds, trip_distance / nullif(duration_seconds / 3600.0, 0) AS speed_mph FROM d
"""

TRIPS_FOR_LOCATION_SQL = """
SELECT CAST(132 AS BIGINT) AS location,
       CAST(count(*) FILTER (WHERE PULocationID = 132) AS BIGINT) AS location_trips,
       CAST(2 AS INTEGER) AS vendor,
       CAST(count(*) FILTER (WHERE TRY_CAST(VendorID AS INTEGER) = 2) AS BIGINT) AS vendor_trips
FROM trips
"""

TRIPS_PER_PAYMENT_TYPE_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY payment_type ORDER BY trips DESC
"""

FARE_SUMMARY_SQL = """
SELECT min(total_amount) AS min_total, max(total_amount) AS max_total, avg(total_amount) AS avg_total,
       round(avg(total_amount)) AS rounded_avg, sum(total_amount) AS sum_total
FROM trips
"""

DISTANCE_BY_PAYMENT_AND_FLAG_SQL = """
SELECT payment_type, store_and_fwd_flag, sum(trip_distance) AS total_distance
FROM trips WHERE trip_distance > 2 GROUP BY payment_type, store_and_fwd_flag
"""

REVENUE_BY_PICKUP_LOCATION_SQL = """
WITH pairs AS (SELECT DISTINCT tripID, PULocationID FROM trips),
fares AS (SELECT tripID, total_amount FROM trips)
SELECT p.PULocationID, sum(f.total_amount) AS sum_of_fares
FROM pairs p JOIN fares f ON p.tripID = f.tripID
GROUP BY p.PULocationID ORDER BY sum_of_fares DESC
"""

TOP_ABSOLUTE_FARES_SQL = """
SELECT tripID, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       abs(total_amount) AS total_fare
FROM trips ORDER BY total_fare DESC NULLS LAST, tripID LIMIT 20
"""

FARE_BUCKETS_SQL = """
SELECT tripID, abs(total_amount) AS total_fare, round(abs(total_amount) / 100.0) AS fare100
FROM trips WHERE abs(total_amount) >= 1
"""

TOP_PICKUP_LOCATIONS_SQL = """
SELECT PULocationID, sum(total_amount) AS total FROM trips
GROUP BY PULocationID ORDER BY total DESC NULLS LAST, PULocationID LIMIT 10
"""

TRIP_ZONE_ENRICHMENT_SQL = """
SELECT t.tripID, t.PULocationID, t.DOLocationID,
       pu.Borough AS PUBorough, pu.Zone AS PUZone, pu.service_zone AS PUService_Zone,
       dz.Borough AS DOBorough, dz.Zone AS DOZone, dz.service_zone AS DOService_Zone
FROM trips t
JOIN taxi_zones pu ON pu.LocationID = CAST(t.PULocationID AS VARCHAR)
JOIN taxi_zones dz ON dz.LocationID = CAST(t.DOLocationID AS VARCHAR)
"""

REPRESENTATIVE_TRIPS_SQL = """
WITH codes AS (SELECT DISTINCT RatecodeID FROM trips WHERE RatecodeID IS NOT NULL ORDER BY RatecodeID LIMIT 10),
firsts AS (SELECT RatecodeID, min(tripID) AS tripID FROM trips WHERE RatecodeID IN (SELECT RatecodeID FROM codes)
           GROUP BY RatecodeID)
SELECT f.RatecodeID, t.tripID, t.trip_distance, t.total_amount
FROM firsts f JOIN trips t ON t.tripID = f.tripID
"""

TRIPS_DEDUPLICATED_SQL = f"""
SELECT *, 1 AS uploads FROM {TRIPS_UTC}
WHERE VendorID IS NULL OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL OR trip_distance IS NULL
UNION ALL
SELECT *, count(*) OVER key AS uploads FROM {TRIPS_UTC}
WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND trip_distance IS NOT NULL
WINDOW key AS (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance)
QUALIFY tripID = min(tripID) OVER key
"""
