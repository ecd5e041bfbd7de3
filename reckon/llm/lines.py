"""Line dedup: remove boilerplate lines that many sites share.

A line that stands on many distinct sites (notices, licences, menus) is boilerplate,
however often one site repeats its own lines. The number of distinct sites of every
line comes from HyperLogLog sketches, which merge as rows are aggregated, so a line on
a third of all pages costs one small sketch a task. Sketches are estimates: lines near
the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.text import documents
from reckon.sources.sinks import work_dir, write_and_read

#: Distinct sites from which a line is boilerplate.
MIN_SITES = 8
#: Estimates within this share of the threshold are checked by an exact count.
MARGIN = 0.25
#: Base-2 logarithm of a sketch's registers; 10 gives a standard error of about 3 %.
SKETCH_SIZE = 10
_SPACE = " \t\x0b\f\r"


def line_hash(line: Column) -> Column:
    """The hash of a line without the white space around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(_SPACE))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes of lines on ``min_sites`` or more distinct sites, with their first place.

    ``lines`` has ``line`` (hash), ``site`` (NULL is a site of its own) and ``at``, where
    the line stands. Returns ``line`` and ``first``, the lowest ``at``.
    """
    site = F.xxhash64(F.col("site").isNull(), "site")
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site, F.lit(SKETCH_SIZE))).alias("sites"), F.min("at").alias("first")
    )
    spread = write_and_read(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), work_dir(lines.sparkSession, "lines"))
    sure, near = F.col("sites") > min_sites * (1 + MARGIN), F.col("sites") <= min_sites * (1 + MARGIN)
    counted = lines.join(spread.where(near).select("line"), "line", "left_semi").select("line", site.alias("site")).distinct()
    exact = counted.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sites).select("line")
    return spread.where(sure).select("line", "first").unionByName(spread.join(exact, "line", "left_semi").select("line", "first"))


def _cleaned(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """``docs`` with ``_cleaned``: the text that stays, ``n_lines`` and ``n_removed``."""
    # Rows are told apart by id and text: lines of another row with the same id stay.
    rows, lines = docs.withColumn("_row", F.xxhash64("doc_id", "text")), F.split("text", "\n")
    each = rows.select("doc_id", "_row", F.col(site).alias("site"), F.posexplode(F.transform(lines, line_hash)).alias("place", "line"))
    each = each.select("line", "site", F.struct("doc_id", "_row", "place").alias("at")).where("line is not null")
    # Only shared lines come back, as places; the texts are shuffled once, by row.
    found = each.join(boilerplate_lines(each, min_sites), "line").where(F.col("at") != F.col("first"))
    places = found.groupBy("at._row").agg(F.sort_array(F.collect_set("at.place")).alias("_places"))
    # What stays is what lies between removed places, so the work is linear in the lines.
    starts, ends = F.concat(F.array(F.lit(-1)), "_places"), F.concat("_places", F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    cleaned = F.struct(
        F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("_places").isNull(), 0).otherwise(F.size("_places")).cast("long").alias("n_removed"),
    )
    return rows.join(places, "_row", "left").withColumn("_cleaned", cleaned).drop("_row", "_places")


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without the lines that ``min_sites`` or more distinct sites share.

    The first occurrence of each such line, by document id and place, stays, so nothing
    is lost from the corpus. Replaces ``text`` and adds ``n_lines`` and ``n_removed``;
    NULL and empty texts have no lines to remove and stay as they are, blank lines stay
    too. Rows with the same id and text are treated alike.
    """
    return _cleaned(docs, site, min_sites).withColumns({x: F.col(f"_cleaned.{x}") for x in ("text", "n_lines", "n_removed")}).drop("_cleaned")


def lines_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without cross-site boilerplate, and how many lines it lost."""
    return remove_boilerplate(documents(spark, source_dir)).select("doc_id", "n_lines", "n_removed", "text")


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents with their own columns and no boilerplate; those of nothing else are dropped."""
    cleaned = _cleaned(docs, site, min_sites).withColumn("text", F.col("_cleaned.text"))
    return cleaned.where((F.col("_cleaned.n_removed") == 0) | (F.btrim("text", F.lit(_SPACE + "\n")) != "")).select(*docs.columns)
