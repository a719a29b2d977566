"""Reference SQL (DuckDB dialect) stating what the championship jobs return."""

CHAMPIONSHIP_PROGRESSION_SQL = """
WITH r AS (SELECT a.year, a.round, e.driverId, e.points, e.position FROM results e JOIN races a USING (raceId)),
grid AS (SELECT * FROM (SELECT DISTINCT year, round FROM r) JOIN (SELECT DISTINCT year, driverId FROM r) USING (year)),
t AS (SELECT g.year, g.round, g.driverId, coalesce(sum(r.points), 0.0) AS points,
             count(*) FILTER (r.position = 1) AS wins
      FROM grid g LEFT JOIN r ON r.year = g.year AND r.driverId = g.driverId AND r.round <= g.round GROUP BY ALL)
SELECT t.year AS race_year, t.round, t.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       t.points, t.wins,
       CAST(1 + (SELECT count(*) FROM t o WHERE o.year = t.year AND o.round = t.round
                 AND (o.points > t.points OR o.points = t.points AND o.wins > t.wins)) AS INTEGER) AS place,
       (SELECT max(o.points) FROM t o WHERE o.year = t.year AND o.round = t.round) - t.points AS gap
FROM t LEFT JOIN drivers d ON d.driverId = t.driverId
"""

SEASON_REVIEW_SQL = f"""
WITH p AS MATERIALIZED ({CHAMPIONSHIP_PROGRESSION_SQL}),
l AS (SELECT race_year, max(round) AS round, CAST(count(DISTINCT round) AS INTEGER) AS rounds FROM p GROUP BY race_year)
SELECT p.race_year, p.driver_id, p.driver_name, p.points, p.wins, l.rounds,
       p.points - (SELECT max(o.points) FROM p o WHERE o.race_year = p.race_year AND o.round = p.round AND o.place > 1) AS margin,
       (SELECT min(x.round) FROM p x WHERE x.race_year = p.race_year AND x.driver_id = p.driver_id
        AND NOT EXISTS (SELECT 1 FROM p y WHERE y.race_year = x.race_year AND y.driver_id = x.driver_id
                        AND y.round >= x.round AND y.place > 1)) AS led_since
FROM p JOIN l USING (race_year, round) WHERE p.place = 1
"""
