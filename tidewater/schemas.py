"""Shared output schemas."""

from pyspark.sql import types as T

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("stn_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("town", T.StringType()),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("DO", T.DoubleType()),
        T.StructField("PH", T.DoubleType()),
        T.StructField("SAL", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("coalition", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)
OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATION_SCHEMA.fields)
READING_COLUMNS = ("TEMP", "DO", "PH", "SAL")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("stn_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_do", T.DoubleType()),
        T.StructField("avg_ph", T.DoubleType()),
        T.StructField("avg_sal", T.DoubleType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("coalition", T.StringType()),
        T.StructField("begin_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("n", T.LongType()),
    ]
)
SUMMARY_COLUMNS = tuple(f.name for f in SUMMARY_SCHEMA.fields)

# Order key carried by curated rows so first-row rules survive shuffles:
# source rank, raw file and line of the first contributing line, then the
# station-list file and line of the joined listing.
ORDER_COLUMN = "_ord"
ORDER_TYPE = T.StructType(
    [
        T.StructField("source", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("dim_file", T.StringType()),
        T.StructField("dim_line", T.LongType()),
    ]
)
