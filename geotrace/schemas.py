"""Explicit schemas for the record types the library reads and writes.

Nothing is inferred: raw text is split by position and every field is cast to
the type declared here.
"""

from pyspark.sql import types as T

# The 27 fields of a web-log line, in file order, with their types.
WEB_LOG_FIELDS = [
    ("ttime", T.DoubleType()),
    ("dtime", T.DoubleType()),
    ("bs", T.LongType()),
    ("imsi", T.StringType()),
    ("mobile_type", T.StringType()),
    ("dest_ip", T.LongType()),
    ("dest_port", T.IntegerType()),
    ("success", T.LongType()),
    ("failure_cause", T.StringType()),
    ("response_time", T.LongType()),
    ("host", T.StringType()),
    ("content_length", T.LongType()),
    ("retransfer_count", T.LongType()),
    ("packets", T.LongType()),
    ("status_code", T.IntegerType()),
    ("web_volume", T.LongType()),
    ("content_type", T.StringType()),
    ("user_agent", T.StringType()),
    ("is_mobile", T.IntegerType()),
    ("e_gprs", T.IntegerType()),
    ("umts_tdd", T.IntegerType()),
    ("icp", T.LongType()),
    ("sc", T.StringType()),
    ("uri", T.StringType()),
    ("os", T.StringType()),
    ("lon", T.DoubleType()),
    ("lat", T.DoubleType()),
]

WEB_LOG_COLUMNS = [name for name, _ in WEB_LOG_FIELDS]

WEB_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WEB_LOG_FIELDS])

LINES_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

CALL_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType(), True),
        T.StructField("local_time", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
    ]
)

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType(), True),
        T.StructField("time", T.DoubleType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)

STAY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType(), True),
        T.StructField("start_time", T.DoubleType(), True),
        T.StructField("end_time", T.DoubleType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)

FLOW_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.LongType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("n_users", T.LongType(), True),
        T.StructField("n_trips", T.LongType(), True),
    ]
)
