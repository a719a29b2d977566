"""Reference SQL (DuckDB dialect) for the fleet reports."""

BOROUGH_REVENUE_SQL = """
SELECT pu.Borough AS borough, CAST(count(*) AS BIGINT) AS trips, sum(t.fare_amount) AS fares,
       sum(t.total_amount) AS totals
FROM trips t
JOIN taxi_zones pu ON pu.LocationID = CAST(t.PULocationID AS VARCHAR)
JOIN taxi_zones dz ON dz.LocationID = CAST(t.DOLocationID AS VARCHAR)
GROUP BY pu.Borough ORDER BY totals DESC NULLS LAST
"""

_HOUR = "hour(tpep_pickup_datetime AT TIME ZONE 'UTC')"

ZONE_HOURLY_DEMAND_SQL = f"""
SELECT PULocationID,
       CAST({_HOUR} // 4 * 4 AS VARCHAR) || 'to' || CAST({_HOUR} // 4 * 4 + 4 AS VARCHAR) AS hour_bucket,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers
FROM trips WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_REVENUE_SQL = """
WITH l AS (SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS v, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts
           FROM invoice_lines)
SELECT Country,
       CAST(count(*) FILTER (WHERE Quantity >= 0) AS BIGINT) AS sale_lines,
       sum(v) FILTER (WHERE Quantity >= 0) AS sales,
       CAST(count(*) FILTER (WHERE Quantity < 0) AS BIGINT) AS cancel_lines,
       sum(v) FILTER (WHERE Quantity < 0) AS cancellations,
       min(ts) AS first_invoice, max(ts) AS last_invoice
FROM l GROUP BY Country
"""
