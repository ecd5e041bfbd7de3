"""Mix sources to target weights by pivotal rounding.

Each source gets a target number of words, and so each of its documents a number of
copies that is seldom whole: a share of 0.4 means the document should be taken with
probability 0.4. Drawing each document on its own would miss the target. Instead two
documents with fractional shares are paired and one's words are moved to the other at
random until one of the shares is 0 or 1; the other goes on to the next pair. Words
only move, so their sum stays at the target, and each share keeps its expected value.

Documents that hold much of their source are decided first, and the others then take up
what was rounded away. The pairs form a tree: documents of about one size are dealt into blocks, each block
leaves one fractional document, and those are dealt into blocks again until each source
has one left of each size. These settle what is left, the large ones first and the small
ones last, so that a source misses its target by no more than small documents can mend.
All of it is plain DataFrame work; a source with most of the rows is just more blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.text import documents
from reckon.sources.sinks import work_dir, write_and_read

#: Documents that are rounded in one block; each step of a block copies its list of results.
BLOCK = 64
#: A document with more than this part of its source's words is decided before the others.
LARGE = 1 / 64
#: No source is taken more often than this.
MOST = 3.0
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """The number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST) -> DataFrame:
    """``sizes`` (one row for each ``source``, with its ``source_size``) with each ``target``.

    Sources sorted by code point, NULL last, take the ``weights`` in turn and share the
    sum of all sizes by them. No target is over ``most`` times its source's size; the
    excess is shared again among the others. The sources at this limit are those with
    the smallest size for their weight, so running sums in that order find the scale
    that is left for the others.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    ranked = ranked.withColumns({"limit": F.col("source_size") * F.lit(float(most)), "fill": F.col("source_size") / F.col("weight")})
    order = Window.orderBy("fill", F.col("source").isNull(), "source")
    capped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    scaled = ranked.withColumns({"i": F.row_number().over(order), "scale": (F.sum("source_size").over(Window.partitionBy()) - capped) / others})
    free = F.when(F.col("scale") * F.col("weight") <= F.col("limit"), F.struct("i", "scale"))
    scaled = scaled.withColumn("free", F.min(free).over(Window.partitionBy()))
    target = F.least("limit", F.coalesce(F.col("free.scale"), F.lit(0.0)) * F.col("weight"))
    return scaled.select("source", "source_size", target.alias("target"))


def _uniform(*of: Column) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone, so that reruns agree."""
    return F.xxhash64(*of).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def _pair(state: Column, unit: Column, seed: int) -> Column:
    """Move words between the open unit of a block and the next one until one is whole."""
    one = state["open"]
    up = F.least(one["words"] * (1 - one["share"]), unit["words"] * unit["share"])
    down = F.least(one["words"] * one["share"], unit["words"] * (1 - unit["share"]))
    to_one = _uniform(F.lit(seed), one["id"], unit["id"]) * (up + down) < down
    # What the open unit gains or loses; the expected gain is 0.
    gain = F.when(to_one, up).otherwise(-down)
    one_share, unit_share = one["share"] + gain / one["words"], unit["share"] - gain / unit["words"]
    one_whole = F.when(to_one, up >= one["words"] * (1 - one["share"])).otherwise(down >= one["words"] * one["share"])

    def unit_with(x: Column, share: Column) -> Column:
        return F.struct(x["id"].alias("id"), x["words"].alias("words"), share.alias("share"))

    done = F.when(one_whole, unit_with(one, F.when(to_one, 1.0).otherwise(0.0))).otherwise(unit_with(unit, F.when(to_one, 0.0).otherwise(1.0)))
    still = F.when(one_whole, unit_with(unit, unit_share)).otherwise(unit_with(one, one_share))
    return F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))


def _settle(units: Column) -> Column:
    """Round the last open units of a source, so that their words come near their sum.

    From the largest to the smallest, a unit is taken if its words fit into what is left;
    then one more is, if that comes nearer.
    """
    ordered = F.reverse(F.array_sort(F.transform(units, lambda x: F.struct(x["words"].alias("words"), x["id"].alias("id"), x["share"].alias("share")))))
    total = F.aggregate(ordered, F.lit(0.0), lambda total, x: total + x["words"] * x["share"])

    def take(state: Column, x: Column) -> Column:
        fits = x["words"] <= state["left"] + 1e-6
        done = F.array(F.struct(x["id"].alias("id"), x["words"].alias("words"), fits.cast("double").alias("share")))
        return F.struct((state["left"] - F.when(fits, x["words"]).otherwise(0.0)).alias("left"), F.concat(state["done"], done).alias("done"))

    start = F.struct(total.alias("left"), F.slice(units, 1, 0).alias("done"))

    def one_more(state: Column) -> Column:
        others = F.filter(state["done"], lambda x: x["share"] == 0)
        nearest = F.array_min(F.transform(others, lambda x: F.struct(F.abs(state["left"] - x["words"]).alias("miss"), x["id"].alias("id"))))
        added = F.coalesce(nearest["miss"] < F.abs(state["left"]), F.lit(False))
        share = lambda x: F.when(added & (x["id"] == nearest["id"]), 1.0).otherwise(x["share"])
        return F.transform(state["done"], lambda x: F.struct(x["id"].alias("id"), x["words"].alias("words"), share(x).alias("share")))

    return F.aggregate(ordered, start, take, one_more)


def _place_large(units: DataFrame, folder: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Round the few largest units of each source; the others' shares make up for it.

    Returns the rounded units, as ``source`` and ``unit``, and the others. The last open
    unit is drawn by its share, unless the others can't make up for it.
    """
    sums = units.groupBy("source").agg(F.sum("words").alias("all"))
    sized = write_and_read(_join(units, sums, ["source"]).withColumn("large", F.col("words") > F.col("all") * LARGE).drop("all"), f"{folder}/sized")
    others = sized.where("not large").drop("large")
    room = others.groupBy("source").agg(F.sum(F.col("words") * F.col("share")).alias("less"), F.sum(F.col("words") * (1 - F.col("share"))).alias("more"))
    large = sized.where("large").groupBy("source").agg(F.sort_array(F.collect_list(F.struct("id", "words", "share"))).alias("units"))
    large = large.select("source", _fold(F.col("units"), seed).alias("state")).select("source", "state.open", "state.done")
    large = _join(large, room, ["source"]).fillna(0.0, ["less", "more"])
    words, share = F.col("open.words"), F.col("open.share")
    can_take, can_leave = F.col("less") >= words * (1 - share), F.col("more") >= words * share
    taken = F.when(can_take & can_leave, _uniform(F.lit(seed), F.col("open.id")) < share).when(can_take != can_leave, can_take).otherwise(share >= 0.5)
    large = large.withColumn("taken", taken.cast("double")).withColumn("left", words * (share - F.col("taken")))
    last = F.struct(F.col("open.id").alias("id"), words.alias("words"), F.col("taken").alias("share"))
    large = write_and_read(large.select("source", F.concat("done", F.array(last)).alias("units"), "left", "less", "more"), f"{folder}/large")
    change = _join(others, large.drop("units"), ["source"])
    share, left = F.col("share"), F.col("left")
    raised, lowered = share + (1 - share) * F.least(F.lit(1.0), left / F.col("more")), share * (1 - F.least(F.lit(1.0), -left / F.col("less")))
    share = F.when((left > 0) & (F.col("more") > 0), raised).when((left < 0) & (F.col("less") > 0), lowered).otherwise(share)
    return large.select("source", F.explode("units").alias("unit")), change.withColumn("share", share).drop("left", "less", "more")


def _fold(units: Column, seed: int) -> Column:
    """Pair the units of a block one after the other; one stays ``open``, the others are ``done``."""
    first = F.struct(units[0].alias("open"), F.slice(units, 1, 0).alias("done"))
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), first, lambda state, unit: _pair(state, unit, seed))


def round_shares(units: DataFrame, seed: int = 0) -> DataFrame:
    """Round the ``share`` (0 to 1) of each unit to 0 or 1, keeping each source's words.

    ``units`` has ``source``, ``id`` (distinct within a source), ``words`` (over 0) and
    ``share``. Each level deals the open units of one source and size (to a power of 2)
    into blocks by their hash and leaves one of a block. Every level is written to the
    shared work folder.
    """
    folder = work_dir(units.sparkSession, "mixing")
    large, others = _place_large(units, folder, seed)
    open_units, done, level = others.withColumn("scale", F.floor(F.log2("words"))), [large], 0
    most = open_units.groupBy("source", "scale").count().agg(F.max("count")).first()[0] or 0
    while most:
        blocks = -(-most // BLOCK)
        block = F.pmod(F.xxhash64(F.lit(seed + level), F.col("id")), F.lit(blocks))
        dealt = open_units.groupBy("source", "scale", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("id", "words", "share"))).alias("units"))
        step = write_and_read(dealt.select("source", "scale", _fold(F.col("units"), seed + level).alias("state")), f"{folder}/{level}")
        done.append(step.select("source", F.explode("state.done").alias("unit")))
        open_units = step.select("source", "scale", "state.open.*")
        most, level = (0 if blocks == 1 else blocks), level + 1
    # At most one unit for each power of 2 is left of a source.
    last = open_units.groupBy("source").agg(F.collect_list(F.struct("id", "words", "share")).alias("units"))
    last = last.select("source", F.explode(_settle(F.col("units"))).alias("unit"))
    for step in done:
        last = last.unionByName(step)
    return last.select("source", "unit.id", F.col("unit.share").cast("int").alias("extra"))


def _decided(docs: DataFrame, weights: tuple[int, ...], most: float, seed: int) -> DataFrame:
    """``docs`` with ``_mix``: ``size``, ``source_size``, ``target`` and ``copies``."""
    folder = work_dir(docs.sparkSession, "mixing")
    rows = docs.withColumn("_size", word_count())
    units = write_and_read(rows.groupBy("source", "doc_id", F.col("_size").alias("size")).agg(F.count(F.lit(1)).alias("n")), f"{folder}/units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = write_and_read(source_targets(sizes, weights, most), f"{folder}/targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = _join(units, targets, ["source"]).withColumn("ratio", ratio).withColumn("whole", F.floor("ratio"))
    wanted = wanted.select("*", F.struct("doc_id", "size").alias("id"), (F.col("ratio") - F.col("whole")).alias("share"))
    open_units = wanted.where("size > 0 and share > 0").select("source", "id", (F.col("size") * F.col("n")).cast("double").alias("words"), "share")
    extra = round_shares(open_units, seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0).cast("int")
    decided = _join(wanted, extra, ["source", "id"])
    decided = decided.select("source", "doc_id", F.col("size").alias("_size"), F.struct("size", "source_size", "target", copies.alias("copies")).alias("_mix"))
    return _join(rows, decided, ["source", "doc_id", "_size"]).drop("_size")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with the ``copies`` that the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``, replacing columns
    of these names. Rows of one id, source and size share one decision. Documents
    without words are not taken; in an empty table nothing is.
    """
    return _decided(docs, weights, most, seed).withColumns({x: F.col(f"_mix.{x}") for x in ("size", "source_size", "target", "copies")}).drop("_mix")


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join on ``keys`` in which NULL equals NULL, with the columns of ``left`` first."""
    renamed = right.withColumnsRenamed({x: f"_{x}" for x in keys})
    on = [left[x].eqNullSafe(renamed[f"_{x}"]) for x in keys]
    return left.join(renamed, on, "left").drop(*(f"_{x}" for x in keys))


def take_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST, seed: int = 0) -> DataFrame:
    """Each document as often as the mix takes it, with its own columns; those without words go."""
    mixed = _decided(docs, weights, most, seed).where("_mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_mix.copies"))).select(*docs.columns)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size and the words that a mix of all sources takes from it."""
    docs = documents(spark, source_dir).select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
