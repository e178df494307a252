"""Declared schemas of the review layouts handled by the library."""

from pyspark.sql import types as T

IMAGE_STRUCT = T.StructType(
    [
        T.StructField("attachment_type", T.StringType()),
        T.StructField("large_image_url", T.StringType()),
        T.StructField("medium_image_url", T.StringType()),
        T.StructField("small_image_url", T.StringType()),
    ]
)

# The current review layout, in its column order.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("helpful_vote", T.LongType()),
        T.StructField("images", T.ArrayType(IMAGE_STRUCT)),
        T.StructField("parent_asin", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("verified_purchase", T.BooleanType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# The older review layout (ratings in `overall`, review time in seconds).
LEGACY_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
    ]
)

# Field names that mark a JSON line as the older layout.
LEGACY_FIELD_NAMES = ["overall", "reviewText", "reviewerID", "summary", "unixReviewTime", "verified"]
