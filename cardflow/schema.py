"""Schemas and column lists of the card-transaction workload.

The message layout is fixed: producers send one JSON object per record with
an array of users, three envelope strings and one transaction.  Every field
is optional, so every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Identity of one landed record: (topic, partition, offset) names it.
RECORD_KEY = ["topic", "partition", "offset"]
# Identity of one transaction row: a record and the user position in it.
TXN_KEY = ["topic", "partition", "offset", "pos"]

NAME = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
])
LOCATION = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
])
PICTURE = T.StructType([
    T.StructField("large", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("thumbnail", T.StringType()),
])
USER = T.StructType([
    T.StructField("gender", T.StringType()),
    T.StructField("name", NAME),
    T.StructField("location", LOCATION),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("salt", T.StringType()),
    T.StructField("md5", T.StringType()),
    T.StructField("sha1", T.StringType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("registered", T.IntegerType()),
    T.StructField("dob", T.IntegerType()),
    T.StructField("phone", T.StringType()),
    T.StructField("cell", T.StringType()),
    T.StructField("PPS", T.StringType()),
    T.StructField("picture", PICTURE),
])
TRAN_DETAIL = T.StructType([
    T.StructField("tran_card_type", T.ArrayType(T.StringType())),
    T.StructField("product_id", T.StringType()),
    T.StructField("tran_amount", T.DoubleType()),
])
MESSAGE = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("user", USER)]))),
    T.StructField("nationality", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("tran_detail", TRAN_DETAIL),
])

# Name of the extra text field from_json fills when a payload does not fully parse.
CORRUPT_COLUMN = "_corrupt_record"
MESSAGE_WITH_CORRUPT = T.StructType(
    MESSAGE.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# The user's 23 leaves, as (output name, path inside the user struct), in schema order.
USER_LEAVES = [
    ("gender", "gender"),
    ("title", "name.title"),
    ("first", "name.first"),
    ("last", "name.last"),
    ("street", "location.street"),
    ("city", "location.city"),
    ("state", "location.state"),
    ("zip", "location.zip"),
    ("email", "email"),
    ("username", "username"),
    ("password", "password"),
    ("salt", "salt"),
    ("md5", "md5"),
    ("sha1", "sha1"),
    ("sha256", "sha256"),
    ("registered", "registered"),
    ("dob", "dob"),
    ("phone", "phone"),
    ("cell", "cell"),
    ("PPS", "PPS"),
    ("large", "picture.large"),
    ("medium", "picture.medium"),
    ("thumbnail", "picture.thumbnail"),
]

# Message fields repeated on every exploded user row.
MESSAGE_COLUMNS = ["nationality", "seed", "version", "tran_card_type", "product_id", "tran_amount"]

# The 30 columns of an enriched transaction row, in archive order.
ARCHIVE_COLUMNS = [
    "gender", "title", "first_name", "last_name", "street", "city", "state", "zip",
    "email", "user_id", "password", "salt", "md5", "sha1", "sha256", "registered", "dob",
    "phone", "cell", "PPS", "large", "medium", "thumbnail", "nationality", "seed",
    "version", "tran_card_type", "product_id", "tran_amount", "tran_date",
]

_INT_COLUMNS = {"zip", "registered", "dob"}
ARCHIVE_SCHEMA = T.StructType([
    T.StructField(
        c,
        T.IntegerType() if c in _INT_COLUMNS
        else T.DoubleType() if c == "tran_amount" else T.StringType())
    for c in ARCHIVE_COLUMNS
])

# The 13 columns kept in the detail store.
DETAIL_COLUMNS = [
    "user_id", "first_name", "last_name", "gender", "city", "state", "zip", "email",
    "nationality", "tran_card_type", "tran_date", "product_id", "tran_amount",
]

# Credentials and personal numbers left out of a reduced archive.
SECRET_COLUMNS = ["password", "salt", "md5", "sha1", "sha256", "PPS"]

# Layout of the landed topic table (one row per broker record).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

YEAR_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("tran_year", T.IntegerType()),
    T.StructField("tran_year_count", T.LongType()),
])

COUNTRY_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("tran_country_count", T.LongType()),
])

TABLE_SCHEMAS = {
    "txn_messages": TOPIC_SCHEMA,
    "txn_reviews": REVIEW_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "archive_commits": ARCHIVE_COMMIT_SCHEMA,
    "year_count_docs": YEAR_DOC_SCHEMA,
    "country_count_docs": COUNTRY_DOC_SCHEMA,
}

# Top-level, tran_detail and user field names of the message layout, for drift checks.
MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]
TRAN_DETAIL_FIELDS = [f.name for f in TRAN_DETAIL.fields]
USER_FIELDS = [f.name for f in USER.fields]

# A parse schema narrowed to what the sales aggregates read: the users'
# registration time, the nationality, the card candidates and the amount.
# Parsing skips every other field.
AGGREGATE_MESSAGE = T.StructType([
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("user", T.StructType([
        T.StructField("registered", T.IntegerType())]))]))),
    T.StructField("nationality", T.StringType()),
    T.StructField("tran_detail", T.StructType([
        T.StructField("tran_card_type", T.ArrayType(T.StringType())),
        T.StructField("tran_amount", T.DoubleType())])),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])
AGGREGATE_COLUMNS = {"tran_year", "tran_amount", "nationality", "tran_card_type"}
