"""Declared schemas.  Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

# One record of the message stream, as a Kafka source delivers it.
MESSAGE_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One try to download a photo.
MEDIA_FETCH = T.StructType(
    [
        T.StructField("media_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# The fields of a post that the service reads.
_MEDIA = T.StructType(
    [
        T.StructField("media_url", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
POST_FIELDS = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("screen_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("country_code", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    ),
                    T.StructField("media", T.ArrayType(_MEDIA)),
                ]
            ),
        ),
    ]
)

POST_ID_AND_FIELDS = T.StructType([T.StructField("id", T.LongType())] + POST_FIELDS.fields)

# Spark's image struct, as the ``image`` data source produces it.
IMAGE = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)
