"""Explicit schemas of the detail and summary tables.

Every input is read with its schema, never inferred, so a changed file layout
fails loudly instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMAGES = StructType(
    [
        StructField("id", StringType()),
        StructField("customer", IntegerType()),
        StructField("space", IntegerType()),
        StructField("created", TimestampType()),
        StructField("finished", TimestampType()),
        StructField("origin", StringType()),
        StructField("media_type", StringType()),
        StructField("family", StringType()),
        StructField("width", IntegerType()),
        StructField("height", IntegerType()),
        StructField("duration", LongType()),
        StructField("tags", ArrayType(StringType())),
        StructField("error", StringType()),
    ]
)

IMAGE_STORAGE = StructType(
    [
        StructField("id", StringType()),
        StructField("customer", IntegerType()),
        StructField("space", IntegerType()),
        StructField("size", LongType()),
        StructField("thumbnail_size", LongType()),
        StructField("adjunct_size", LongType()),
        StructField("last_checked", TimestampType()),
        StructField("checking_in_progress", BooleanType()),
    ]
)

ADJUNCTS = StructType(
    [
        StructField("asset_id", StringType()),
        StructField("adjunct_id", StringType()),
        StructField("origin", StringType()),
        StructField("media_type", StringType()),
        StructField("size", LongType()),
        StructField("created", TimestampType()),
    ]
)

CUSTOMER_STORAGE = StructType(
    [
        StructField("customer", IntegerType()),
        StructField("space", IntegerType()),
        StructField("storage_policy", StringType()),
        StructField("image_count", LongType()),
        StructField("image_bytes", LongType()),
        StructField("thumbnail_bytes", LongType()),
        StructField("adjunct_count", LongType()),
        StructField("adjunct_bytes", LongType()),
        StructField("last_calculated", TimestampType()),
    ]
)

ENTITY_COUNTERS = StructType(
    [
        StructField("counter_type", StringType()),
        StructField("scope", StringType()),
        StructField("customer", IntegerType()),
        StructField("next_value", LongType()),
    ]
)

# What the application commits to image_storage, in the order of write_no.
IMAGE_WRITES = StructType(
    [
        StructField("write_no", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("deleted", BooleanType()),
        StructField("id", StringType()),
        StructField("customer", IntegerType()),
        StructField("space", IntegerType()),
        StructField("size", LongType()),
        StructField("thumbnail_size", LongType()),
        StructField("adjunct_size", LongType()),
    ]
)

TABLES: dict[str, StructType] = {
    "images": IMAGES,
    "image_storage": IMAGE_STORAGE,
    "adjuncts": ADJUNCTS,
    "customer_storage": CUSTOMER_STORAGE,
    "entity_counters": ENTITY_COUNTERS,
}

# Column names of the service's relational database, mapped to ours, for the
# columns the jobs read. Used when a table is read over JDBC from the
# application's own schema; columns not listed are read as NULL.
DATABASE_COLUMNS: dict[str, dict[str, str]] = {
    "image_storage": {
        "Id": "id",
        "Customer": "customer",
        "Space": "space",
        "Size": "size",
        "ThumbnailSize": "thumbnail_size",
        "AdjunctSize": "adjunct_size",
    },
    "adjuncts": {"AssetId": "asset_id", "Origin": "origin"},
    "images": {"Customer": "customer", "Space": "space"},
    "customer_storage": {
        "Customer": "customer",
        "Space": "space",
        "StoragePolicy": "storage_policy",
        "NumberOfStoredImages": "image_count",
        "TotalSizeOfStoredImages": "image_bytes",
        "TotalSizeOfThumbnails": "thumbnail_bytes",
        "NumberOfStoredAdjuncts": "adjunct_count",
        "TotalSizeOfStoredAdjuncts": "adjunct_bytes",
        "LastCalculated": "last_calculated",
    },
    "entity_counters": {"Type": "counter_type", "Scope": "scope", "Customer": "customer", "Next": "next_value"},
}

# The grouping keys of the storage summary: a space is identified by its owner.
SPACE_KEYS = ("customer", "space")

# The five storage measures, in the order reports list them.
MEASURES = ("image_count", "image_bytes", "thumbnail_bytes", "adjunct_count", "adjunct_bytes")

# Counter types the counter job works on.
SPACE_IMAGES = "space-images"
CUSTOMER_IMAGES = "customer-images"

# Storage policy the repair writes into every live space row.
DEFAULT_POLICY = "default"

COUNTER_KEYS = ("counter_type", "scope", "customer")
