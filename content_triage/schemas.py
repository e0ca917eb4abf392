"""Schemas of the inputs and the stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARTICLE_COLUMNS = ("title", "text", "subject", "date")

ARTICLES = StructType([StructField(c, StringType()) for c in ARTICLE_COLUMNS])

STORED_ARTICLES = StructType(
    ARTICLES.fields
    + [StructField("row_hash", StringType()), StructField("date_key", StringType())]
)

# One row per listed file, as Spark's binaryFile source reports it (renamed).
LISTING = StructType(
    [
        StructField("path", StringType()),
        StructField("modified", TimestampType()),
        StructField("length", LongType()),
        StructField("imagebytes", BinaryType()),
    ]
)

IMAGE_SOURCES = StructType(
    [
        StructField("folder", StringType()),
        StructField("location", StringType()),
        StructField("rank", IntegerType()),
        StructField("kind", StringType()),
    ]
)

# Stored images: the columns jobs return first, then where the file came
# from and a 64-bit digest of the bytes (to tell changed files apart).
IMAGES = StructType(
    [
        StructField("filename", StringType()),
        StructField("imagebytes", BinaryType()),
        StructField("folder", StringType()),
        StructField("modified", TimestampType()),
        StructField("digest", LongType()),
    ]
)

BUCKETED_IMAGES = StructType(IMAGES.fields + [StructField("bucket", StringType())])

IMAGE_TEXT = StructType(
    [
        StructField("filename", StringType()),
        StructField("text", StringType()),
        StructField("error", StringType()),
        StructField("recogniser", StringType()),
        StructField("modified", TimestampType()),
        StructField("digest", LongType()),
    ]
)

TEXT_RESULTS = StructType(
    [
        StructField("title", StringType()),
        StructField("category", StringType()),
        StructField("row_hash", StringType()),
        StructField("date", StringType()),
    ]
)

IMAGE_RESULTS = StructType(
    [
        StructField("filename", StringType()),
        StructField("category", StringType()),
        StructField("modified", TimestampType()),
    ]
)

IMAGE_ERRORS = StructType(
    [StructField("filename", StringType()), StructField("error", StringType()), StructField("recogniser", StringType())]
)

RULES = StructType(
    [
        StructField("priority", IntegerType()),
        StructField("keyword", StringType()),
        StructField("category", StringType()),
    ]
)

TAXONOMY_DOCUMENT = StructType(
    [
        StructField(
            "threat_categories",
            ArrayType(
                StructType(
                    [
                        StructField("category", StringType()),
                        StructField("keywords", ArrayType(StringType())),
                    ]
                )
            ),
        )
    ]
)

STORED_TAXONOMY = StructType(
    [StructField("version", LongType())] + TAXONOMY_DOCUMENT.fields
)

# Long form of both result tables, the input of every report.
LABELLED = StructType(
    [
        StructField("source", StringType()),
        StructField("item", StringType()),
        StructField("category", StringType()),
        StructField("time", TimestampType()),
    ]
)

BENIGN = "Unknown"
TEXT_SOURCE = "Text"
IMAGE_SOURCE = "Images"
