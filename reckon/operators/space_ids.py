"""Counters that hand out space ids.

A ``space`` counter holds the id that its customer's next space gets. If that id was used
before, a new space would take over the images, adjuncts or totals of the old one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import asset_prefix, prefix_segment, required_integer
from reckon.operators.counters import COUNTER_COLUMNS, space_image_counters

SPACE = "space"


def plain_integer(text: Column) -> Column:
    """The int that a text of plain digits denotes ('07' is 7), or NULL for any other text."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def highest_space_ids(images: DataFrame, image_storage: DataFrame, adjuncts: DataFrame, customer_storage: DataFrame, entity_counters: DataFrame) -> DataFrame:
    """``customer`` and ``highest``, the greatest space id that any table has for it.

    Each table is aggregated by customer first, so no detail row is shuffled. Ids in
    texts that are not plain digits are left out.
    """
    prefix = adjuncts.select(asset_prefix(F.col("asset_id")).alias("prefix"))
    used = [
        images.select("customer", "space"),
        image_storage.select("customer", "space"),
        customer_storage.select("customer", "space"),
        prefix.select(*(plain_integer(prefix_segment(F.col("prefix"), n)).alias(x) for n, x in ((1, "customer"), (2, "space")))),
        space_image_counters(entity_counters).select("customer", plain_integer(F.col("scope")).alias("space")),
    ]
    each = [x.groupBy("customer").agg(F.max("space").alias("highest")) for x in used]
    return reduce(DataFrame.unionByName, each).groupBy("customer").agg(F.max("highest").alias("highest")).where("customer is not null and highest is not null")


def next_space_ids(entity_counters: DataFrame, highest: DataFrame) -> DataFrame:
    """``entity_counters`` with ``corrected``, the value that each counter should have.

    A ``space`` counter is raised over every id in use, never lowered; its scope names the
    customer, and one that is no integer fails the query. Other counters keep their value.
    """
    is_space = F.col("counter_type").eqNullSafe(SPACE)
    spaces = entity_counters.where(is_space).withColumn("owner", required_integer(F.col("scope"), "space counter scope"))
    joined = spaces.join(highest.withColumnRenamed("customer", "owner"), "owner", "left")
    corrected = F.greatest("next_value", F.col("highest").cast("long") + 1)
    others = entity_counters.where(~is_space).select(*COUNTER_COLUMNS, F.col("next_value").alias("corrected"))
    return joined.select(*COUNTER_COLUMNS, corrected.alias("corrected")).unionByName(others)
