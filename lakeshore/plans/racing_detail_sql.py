"""Reference SQL (DuckDB dialect) for the race-detail jobs."""

DRIVER_RACE_PACE_SQL = """
WITH d AS (
  SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS laps,
         min(milliseconds) AS best_lap_ms, avg(milliseconds) AS mean_lap_ms,
         CAST(sum(milliseconds) AS BIGINT) AS total_ms
  FROM lap_times GROUP BY raceId, driverId)
SELECT *, CAST(rank() OVER (PARTITION BY race_id ORDER BY mean_lap_ms ASC NULLS LAST) AS INTEGER) AS pace_rank
FROM d
"""

PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_pit_ms, avg(milliseconds) AS mean_pit_ms,
       min(milliseconds) AS shortest_pit_ms, min(lap) AS first_stop_lap
FROM pit_stops GROUP BY raceId, driverId
"""


def _ms(col: str) -> str:
    pat = r"'^(?:([0-9]+):)?([0-9]{1,2})\.([0-9]{3})$'"
    return (f"CASE WHEN regexp_matches({col}, {pat}) THEN "
            f"coalesce(TRY_CAST(nullif(regexp_extract({col}, {pat}, 1), '') AS BIGINT), 0) * 60000 "
            f"+ CAST(regexp_extract({col}, {pat}, 2) AS BIGINT) * 1000 "
            f"+ CAST(regexp_extract({col}, {pat}, 3) AS BIGINT) END")


QUALIFYING_TIMES_SQL = f"""
WITH q AS (
  SELECT qualifyingId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
         {_ms('q1')} AS q1_ms, {_ms('q2')} AS q2_ms, {_ms('q3')} AS q3_ms
  FROM qualifying),
b AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM q)
SELECT *, CAST(rank() OVER (PARTITION BY race_id ORDER BY best_ms ASC NULLS LAST) AS INTEGER) AS best_rank FROM b
"""
