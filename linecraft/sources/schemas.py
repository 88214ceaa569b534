"""Explicit schemas of the landed line tables.

Reading with a fixed schema keeps scans cheap (no inference pass) and makes a
job fail loudly when a producer changes the layout.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType

ACCESS_LOG_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("pos", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

BOOK_LINES_SCHEMA = StructType(
    [
        StructField("book_id", LongType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

WEEKLY_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("pos", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

WORD_PAIRS_SCHEMA = StructType(
    [
        StructField("pair_id", LongType(), True),
        StructField("a", StringType(), True),
        StructField("b", StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "access_log": ACCESS_LOG_SCHEMA,
    "book_lines": BOOK_LINES_SCHEMA,
    "weekly_lines": WEEKLY_LINES_SCHEMA,
    "word_pairs": WORD_PAIRS_SCHEMA,
}
