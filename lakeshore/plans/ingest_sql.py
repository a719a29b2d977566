"""Reference SQL (DuckDB dialect) for the processed racing tables, load time left out.

``data_source`` is the default lineage text and ``file_date`` is NULL.
"""

_LINEAGE = "'raw_zone' AS data_source, CAST(NULL AS VARCHAR) AS file_date"

PROCESSED_SQL = {
    "circuits": f"""SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
        lat AS latitude, lng AS longitude, alt AS altitude, {_LINEAGE} FROM circuits""",
    "constructors": f"""SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
        {_LINEAGE} FROM constructors""",
    "drivers": f"""SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
        name.forename || ' ' || name.surname AS name, dob, nationality, {_LINEAGE} FROM drivers""",
    "races": f"""SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
        try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
        {_LINEAGE} FROM races""",
    "results": f"""SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
        constructorId AS constructor_id, number, grid, position, positionText AS position_text,
        positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap, rank,
        fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed, {_LINEAGE} FROM results""",
    "lap_times": f"""SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds,
        {_LINEAGE} FROM lap_times""",
    "pit_stops": f"""SELECT raceId AS race_id, driverId AS driver_id, stop, lap, CAST(NULL AS INTEGER) AS position,
        time, duration, milliseconds, {_LINEAGE} FROM pit_stops""",
    "qualifying": f"""SELECT qualifyingId AS qualifying_id, raceId AS race_id, driverId AS driver_id,
        constructorId AS constructor_id, number, position, q1, q2, q3, {_LINEAGE} FROM qualifying""",
}
