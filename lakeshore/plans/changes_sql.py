"""Reference SQL (DuckDB dialect) for the table-change and retail jobs."""

TRIPS_UPDATE_WHERE_SQL = """
SELECT tripID, CASE WHEN store_and_fwd_flag = 'N' THEN 'Y' ELSE store_and_fwd_flag END AS store_and_fwd_flag,
       passenger_count, total_amount
FROM trips
"""

TRIPS_DELETE_WHERE_SQL = """
SELECT tripID, passenger_count, store_and_fwd_flag, total_amount FROM trips
WHERE NOT coalesce(passenger_count = 1, false)
"""

TRIPS_ZORDER_SQL = """
SELECT tripID, PULocationID, payment_type, total_amount FROM trips
"""

CUSTOMER_COUNTS_SQL = """
SELECT CustomerID, Country, CAST(count(*) AS BIGINT) AS total_orders FROM invoice_lines GROUP BY CustomerID, Country
"""

CUSTOMER_COUNTS_MERGE_SQL = """
WITH l AS (SELECT *, try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS invoice_at FROM invoice_lines),
stored AS (SELECT CustomerID, Country, count(*) AS n FROM l WHERE invoice_at < TIMESTAMP '2018-12-01 00:00:00'
           GROUP BY CustomerID, Country),
batch AS (SELECT CustomerID, Country, count(*) AS n FROM l WHERE invoice_at >= TIMESTAMP '2018-12-01 00:00:00'
          GROUP BY CustomerID, Country)
SELECT s.CustomerID, s.Country, CAST(s.n + coalesce(b.n, 0) AS BIGINT) AS total_orders
FROM stored s LEFT JOIN batch b ON s.Country = b.Country AND s.CustomerID = b.CustomerID
UNION ALL
SELECT b.CustomerID, b.Country, CAST(b.n AS BIGINT) AS total_orders FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.Country = b.Country AND s.CustomerID = b.CustomerID)
"""
