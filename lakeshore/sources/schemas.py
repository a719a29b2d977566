"""Declared schemas of the landing feeds (racing, taxi, retail)."""

from __future__ import annotations

from pyspark.sql import types as T

# Racing feeds, as the loading jobs declare them. Ids are 64-bit.
CIRCUITS = T.StructType([
    T.StructField("circuitId", T.LongType()),
    T.StructField("circuitRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("alt", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

CONSTRUCTORS = T.StructType([
    T.StructField("constructorId", T.LongType()),
    T.StructField("constructorRef", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

DRIVER_NAME = T.StructType([
    T.StructField("forename", T.StringType()),
    T.StructField("surname", T.StringType()),
])

DRIVERS = T.StructType([
    T.StructField("driverId", T.LongType()),
    T.StructField("driverRef", T.StringType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", DRIVER_NAME),
    T.StructField("dob", T.DateType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("url", T.StringType()),
])

RACES = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("circuitId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("url", T.StringType()),
])

RESULTS = T.StructType([
    T.StructField("resultId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("grid", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("positionText", T.StringType()),
    T.StructField("positionOrder", T.IntegerType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("laps", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
    T.StructField("fastestLap", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("fastestLapTime", T.StringType()),
    T.StructField("fastestLapSpeed", T.StringType()),
    T.StructField("statusId", T.LongType()),
])

LAP_TIMES = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

# The pit-stop feed declares ``position`` although deliveries never carry it;
# it is kept so that the processed table has a stable shape.
PIT_STOPS = T.StructType([
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("stop", T.IntegerType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("time", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("milliseconds", T.IntegerType()),
])

QUALIFYING = T.StructType([
    T.StructField("qualifyingId", T.LongType()),
    T.StructField("raceId", T.LongType()),
    T.StructField("driverId", T.LongType()),
    T.StructField("constructorId", T.LongType()),
    T.StructField("number", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
])

# Taxi trips, typed.
TRIPS = T.StructType([
    T.StructField("tripID", T.LongType()),
    T.StructField("VendorID", T.StringType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.StringType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

TRIP_COLUMNS = [f.name for f in TRIPS.fields]
FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]

# Messages as a message hub delivers them.
MESSAGES = T.StructType([
    T.StructField("body", T.BinaryType()),
    T.StructField("partition", T.StringType()),
    T.StructField("offset", T.StringType()),
    T.StructField("sequenceNumber", T.LongType()),
    T.StructField("enqueuedTime", T.TimestampType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("partitionKey", T.StringType()),
])

# The 17 comma-separated fields of a trip message body, in order, with the
# type each field is read as.
MESSAGE_FIELDS = [
    ("VendorID", "string"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("RatecodeID", "string"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("payment_type", "string"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
]

TAXI_ZONES = T.StructType([
    T.StructField("LocationID", T.StringType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.LongType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.StringType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
])
