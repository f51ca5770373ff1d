"""Fixed schemas of the landed tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
])

TABLE_CATALOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("created_ts", T.TimestampType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("filter_id", T.IntegerType()),
    T.StructField("topic_filter", T.StringType()),
])

REGISTER_POLLS = T.StructType([
    T.StructField("unit_id", T.StringType()),
    T.StructField("cycle_id", T.LongType()),
    T.StructField("poll_ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("address", T.IntegerType()),
    T.StructField("raw", T.IntegerType()),
    T.StructField("result_code", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
])

REGISTER_MAP = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("address", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("is_signed", T.BooleanType()),
])

TAGGED_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tags", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("text", T.StringType()),
    ]))),
])

# One decoded metric of a payload, in array order.
METRIC = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("value_kind", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value_double", T.DoubleType()),
    T.StructField("value_long", T.LongType()),
    T.StructField("value_bool", T.BooleanType()),
])

READINGS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value_double", T.DoubleType()),
    T.StructField("value_long", T.LongType()),
    T.StructField("value_bool", T.BooleanType()),
    T.StructField("status", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

SENSOR_DATA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

NODE_DATA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
    T.StructField("is_alarm", T.BooleanType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

READING_COLUMNS = [f.name for f in READINGS.fields]

AUDIT = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("value_num", T.DoubleType()),
])

AUDIT_COLUMNS = [f.name for f in AUDIT.fields]
