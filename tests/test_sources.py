"""Reading tables from the catalog with the service database's column names, and
the explicit schemas of Parquet reads."""

from __future__ import annotations

import os

import pytest

from reckon import schemas
from reckon.sources.tables import Source, footer_columns, read_inputs, read_table


def test_a_missing_column_is_refused_and_other_tables_are_not_opened(spark, scratch):
    renamed = spark.createDataFrame([], schemas.IMAGE_STORAGE).withColumnRenamed("size", "bytes")
    renamed.write.parquet(f"{scratch}/image_storage.parquet")
    spark.createDataFrame([], schemas.IMAGES).write.parquet(f"{scratch}/images.parquet")
    inputs = read_inputs(spark, scratch)
    assert inputs.images.count() == 0
    with pytest.raises(ValueError, match="size"):
        inputs.image_storage
    renamed.createOrReplaceTempView("renamed_storage")
    with pytest.raises(ValueError, match="size"):
        read_table(spark, Source("table", "renamed_storage"), schemas.IMAGE_STORAGE)


def test_columns_come_from_one_footer_and_from_partition_folders(spark, scratch):
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{scratch}/t")
    os.makedirs(f"{scratch}/t/_staging-0")
    assert footer_columns(spark, f"{scratch}/t") == ["id", "part"]
    assert footer_columns(spark, f"{scratch}/t*") == ["id", "part"]
    with pytest.raises(FileNotFoundError):
        footer_columns(spark, f"{scratch}/none")


def test_database_column_names_are_mapped_and_missing_columns_are_null(spark):
    raw = spark.createDataFrame(
        [("1/2/a", 1, 2, 10, 1, None)],
        '`Id` string, `Customer` int, `Space` int, `Size` bigint, `ThumbnailSize` bigint, `AdjunctSize` bigint',
    )
    raw.createOrReplaceTempView("image_storage_in_database")
    source = Source("table", "image_storage_in_database", columns=schemas.DATABASE_COLUMNS["image_storage"])
    df = read_table(spark, source, schemas.IMAGE_STORAGE)
    assert df.schema == schemas.IMAGE_STORAGE
    row = df.first()
    assert (row.id, row.customer, row.space, row.size, row.adjunct_size, row.checking_in_progress) == ("1/2/a", 1, 2, 10, None, None)


def test_counter_columns_and_casts(spark):
    raw = spark.createDataFrame([("space-images", "7", "3", 4)], '`Type` string, `Scope` string, `Customer` string, `Next` int')
    raw.createOrReplaceTempView("entity_counters_in_database")
    source = Source("table", "entity_counters_in_database", columns=schemas.DATABASE_COLUMNS["entity_counters"])
    df = read_table(spark, source, schemas.ENTITY_COUNTERS)
    assert df.schema == schemas.ENTITY_COUNTERS and tuple(df.first()) == ("space-images", "7", 3, 4)


def test_parquet_inputs_have_the_explicit_schemas(spark, data_dir):
    t = read_inputs(spark, f"{data_dir}/sf0.001")
    for name, schema in schemas.TABLES.items():
        assert getattr(t, name).schema == schema


def test_jdbc_sources_merge_shared_and_per_table_options():
    from reckon.sources.tables import jdbc_sources

    sources = jdbc_sources("jdbc:example://db", {"user": "u"}, table_options={"image_storage": {"partitionColumn": "Customer", "numPartitions": "64"}})
    assert sources["image_storage"].options == {"url": "jdbc:example://db", "user": "u", "partitionColumn": "Customer", "numPartitions": "64"}
    assert sources["adjuncts"].options == {"url": "jdbc:example://db", "user": "u"}
    assert sources["entity_counters"].columns["Next"] == "next_value"
