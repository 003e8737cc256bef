"""Record layouts shared by the whole library.

Payload schemas are fixed and applied on read, with every field nullable:
messages are untrusted text, so a missing or mistyped field must become a
null instead of an error.
"""

from pyspark.sql import types as T

# Columns of a message as a topic consumer receives it, in order.
ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

ENVELOPE_SCHEMA = T.StructType(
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

# Client GPS ping: epoch seconds with a fraction, coordinates in degrees.
PING_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

# Restaurant campaign; the three times are epoch seconds as sent.
CAMPAIGN_FIELDS = (
    "restaurant_id",
    "adv_campaign_id",
    "adv_campaign_content",
    "adv_campaign_owner",
    "adv_campaign_owner_contact",
    "adv_campaign_datetime_start",
    "adv_campaign_datetime_end",
    "datetime_created",
)

CAMPAIGN_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in CAMPAIGN_FIELDS[:5]]
    + [T.StructField(name, T.LongType()) for name in CAMPAIGN_FIELDS[5:]]
)

# Subscription plan; the money amount is a double, as sent.
PLAN_FIELDS = ("subscription_id", "name", "description", "price", "currency")

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

# Columns of the geo campaign table that the matching uses.
GEO_CAMPAIGN_COLUMNS = ("id", "name", "description", "start_time", "end_time", "point_lat", "point_lon")

# Geo offer, in output order.
OFFER_COLUMNS = (
    "client_id",
    "distance",
    "adv_campaign_id",
    "adv_campaign_name",
    "adv_campaign_description",
    "adv_campaign_start_time",
    "adv_campaign_end_time",
    "adv_campaign_point_lat",
    "adv_campaign_point_lon",
    "created_at",
)

# Feedback table row without the generated id, in output order.
FEEDBACK_COLUMNS = CAMPAIGN_FIELDS + ("client_id", "trigger_datetime_created", "feedback")

# Columns that the feedback table declares NOT NULL, besides its id.
FEEDBACK_REQUIRED = CAMPAIGN_FIELDS + ("client_id", "trigger_datetime_created")

FEEDBACK_SCHEMA = T.StructType(
    CAMPAIGN_SCHEMA.fields
    + [
        T.StructField("client_id", T.StringType()),
        T.StructField("trigger_datetime_created", T.LongType()),
        T.StructField("feedback", T.StringType()),
    ]
)

FEEDBACK_REJECT_SCHEMA = T.StructType(
    CAMPAIGN_SCHEMA.fields
    + [
        T.StructField("client_id", T.StringType()),
        T.StructField("trigger_datetime_created", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

OFFER_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("distance", T.IntegerType()),
        T.StructField("adv_campaign_id", T.LongType()),
        T.StructField("adv_campaign_name", T.StringType()),
        T.StructField("adv_campaign_description", T.StringType()),
        T.StructField("adv_campaign_start_time", T.TimestampType()),
        T.StructField("adv_campaign_end_time", T.TimestampType()),
        T.StructField("adv_campaign_point_lat", T.DoubleType()),
        T.StructField("adv_campaign_point_lon", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
