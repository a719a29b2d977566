"""lakeshore: Spark jobs for a motor-racing data lake, taxi-trip analytics,
retail table changes, trip-message streams and trip-duration models.

Every job is a plain function over DataFrames; paths, clocks, seeds and
thresholds are arguments, and table data never passes through the driver.
"""

__version__ = "0.1.0"
