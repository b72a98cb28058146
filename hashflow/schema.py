"""Record layouts shared by every operator.

A stored post has seven fields; the producer adds five ingest fields before
publishing. Topic records carry the post as a UTF-8 JSON payload in ``value``.
"""

from pyspark.sql import types as T

# The seven fields a stored corpus post carries.
POST_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("likes", T.IntegerType()),
    T.StructField("retweets", T.IntegerType()),
]

# The five fields the producer adds to every post it sends.
INGEST_FIELDS = [
    T.StructField("total_likes", T.IntegerType()),
    T.StructField("total_retweets", T.IntegerType()),
    T.StructField("viral_score", T.DoubleType()),
    T.StructField("streaming_timestamp", T.StringType()),
    T.StructField("batch_id", T.StringType()),
]

POST_SCHEMA = T.StructType(POST_FIELDS)
TOPIC_POST_SCHEMA = T.StructType(POST_FIELDS + INGEST_FIELDS)
CORRUPT_COLUMN = "_corrupt_record"
DECODE_SCHEMA = T.StructType(POST_FIELDS + INGEST_FIELDS + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# Column order of a decoded topic post.
TOPIC_POST_COLUMNS = [f.name for f in TOPIC_POST_SCHEMA.fields]
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

# Layout of a topic record as a Kafka source (or an archive of one) delivers it.
RECORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
