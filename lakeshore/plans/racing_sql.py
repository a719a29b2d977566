"""Reference SQL (DuckDB dialect) stating what the racing jobs return.

Each constant reads the raw tables as views under their own names. Tests run
them in DuckDB and compare with the Spark jobs.
"""

RACE_CIRCUITS_SQL = """
SELECT r.raceId AS race_id, CAST(r.year AS INTEGER) AS race_year, r.name AS race_name,
       try_strptime(CAST(r.date AS VARCHAR) || ' ' || r.time, '%Y-%m-%d %H:%M:%S') AS race_date,
       c.location AS circuit_location
FROM races r JOIN circuits c ON r.circuitId = c.circuitId
"""

CALCULATED_RACE_RESULTS_SQL = """
SELECT CAST(ra.year AS INTEGER) AS race_year, c.name AS team_name,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       CAST(r.position AS INTEGER) AS position, r.points,
       CAST(11 - r.position AS INTEGER) AS calculated_points
FROM results r
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position BETWEEN 1 AND 10
"""

_RACE_RESULT_ROWS = """
SELECT ra.year AS race_year, d.nationality AS driver_nationality,
       d.name.forename || ' ' || d.name.surname AS driver_name, c.name AS team,
       r.points, r.position
FROM results r
JOIN races ra ON r.raceId = ra.raceId
JOIN circuits ci ON ra.circuitId = ci.circuitId
JOIN drivers d ON r.driverId = d.driverId
JOIN constructors c ON r.constructorId = c.constructorId
"""

DRIVER_STANDINGS_SQL = f"""
WITH rr AS ({_RACE_RESULT_ROWS}),
g AS (
  SELECT race_year, driver_nationality, driver_name, team, sum(points) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, driver_nationality, driver_name, team)
SELECT CAST(race_year AS INTEGER) AS race_year, driver_nationality, driver_name, team, total_points,
       CAST(wins AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM g
"""

CONSTRUCTOR_STANDINGS_SQL = f"""
WITH rr AS ({_RACE_RESULT_ROWS}),
g AS (
  SELECT race_year, team, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY race_year, team)
SELECT CAST(race_year AS INTEGER) AS race_year, team, total_points, CAST(wins AS BIGINT) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM g
"""

DOMINANT_DRIVERS_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL})
SELECT driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calc WHERE race_year BETWEEN 2001 AND 2020
GROUP BY driver_name HAVING count(*) >= 50
ORDER BY avg_points DESC
"""

DOMINANT_TEAMS_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL})
SELECT team_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       sum(calculated_points) / count(*) AS avg_points
FROM calc GROUP BY team_name HAVING count(*) >= 100
ORDER BY avg_points DESC
"""

DOMINANT_DRIVER_RANK_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL}),
t AS (SELECT driver_name, count(*) AS total_races, sum(calculated_points) AS total_points,
             sum(calculated_points) / count(*) AS avg_points
      FROM calc GROUP BY driver_name HAVING count(*) >= 50)
SELECT driver_name, CAST(total_races AS BIGINT) AS total_races, CAST(total_points AS BIGINT) AS total_points,
       avg_points, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank
FROM t
"""

DOMINANT_TEAM_RANK_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL}),
t AS (SELECT team_name, count(*) AS total_races, sum(calculated_points) AS total_points,
             sum(calculated_points) / count(*) AS avg_points
      FROM calc GROUP BY team_name HAVING count(*) >= 100)
SELECT team_name, CAST(total_races AS BIGINT) AS total_races, CAST(total_points AS BIGINT) AS total_points,
       avg_points, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank
FROM t
"""

TOP_DRIVERS_BY_YEAR_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL}),
ranked AS ({DOMINANT_DRIVER_RANK_SQL})
SELECT race_year, driver_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc WHERE driver_name IN (SELECT driver_name FROM ranked WHERE driver_rank <= 10)
GROUP BY race_year, driver_name
ORDER BY race_year, avg_points DESC
"""

TOP_TEAMS_BY_YEAR_SQL = f"""
WITH calc AS ({CALCULATED_RACE_RESULTS_SQL}),
ranked AS ({DOMINANT_TEAM_RANK_SQL})
SELECT race_year, team_name, CAST(count(*) AS BIGINT) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calc WHERE team_name IN (SELECT team_name FROM ranked WHERE team_rank <= 5)
GROUP BY race_year, team_name
ORDER BY race_year, avg_points DESC
"""
