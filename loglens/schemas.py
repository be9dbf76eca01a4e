"""Declared schemas of every table the jobs read or write (no inference)."""

from pyspark.sql import types as T

# One request after parsing a log line with the training grammar.
REQUEST_FIELDS = [
    T.StructField("ip", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
]
REQUEST = T.StructType(REQUEST_FIELDS)
REQUEST_COLUMNS = [f.name for f in REQUEST_FIELDS]

LABEL_COLUMNS = ["anomalous", "category"]
LABELLED = T.StructType(REQUEST_FIELDS + [
    T.StructField("anomalous", T.IntegerType()),
    T.StructField("category", T.StringType()),
])
LABELLED_COLUMNS = [f.name for f in LABELLED.fields]

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A message as stored by a broker (Kafka's source schema).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LABELLED_MESSAGES = T.StructType([*ENVELOPE.fields, *LABELLED.fields[-2:]])

# The JSON payload of a wire message; every field is read as text.
WIRE_FIELDS = ["ip_address", "date_time", "request_type", "request_arg",
               "status_code", "response_size", "referrer", "user_agent"]

MODEL_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

MODEL_CLASSES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("class_index", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
])

SUBSCRIBERS = T.StructType([
    T.StructField("signup_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

TABLES = {
    "log_lines": LOG_LINES,
    "wire_messages": ENVELOPE,
    "labelled_messages": LABELLED_MESSAGES,
    "labelled_requests": LABELLED,
    "model_scores": MODEL_SCORES,
    "model_classes": MODEL_CLASSES,
    "subscribers": SUBSCRIBERS,
}

# The seven categories of the labelled log; the six incident types follow the first.
NORMAL_CATEGORY = "not anomalous"
INCIDENT_TYPES = ["error_spike", "ddos", "size_anomaly", "false_positive", "cross_field", "slow_burst"]
