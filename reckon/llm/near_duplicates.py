"""Near duplicates: an exact join on the Jaccard similarity of word shingles.

Two texts that share enough shingles must share some of their rarest, so only a prefix
of each text's shingles, sorted from rare to frequent, is compared at first. A prefix
that is one shingle longer must share one more. Texts whose shingles are frequent get
longer prefixes, as far as that lowers the estimated number of candidates; two texts
are compared in full if they share as many prefix shingles as the shorter rule asks.

Texts with equal shingle sets count as one, and so do prefix shingles that the same texts
hold. Before pairs are formed, each text that shares prefix shingles with many others meets
them around one of them, in blocks of bounded size, and similar ones are put into one group. Pairs are then only formed between unlike groups, so
a group of many thousand copies never becomes pairs. Every pair that shares enough of
both prefixes is either within a group already or compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.graph import components, look_up, may_hold, set_filter
from reckon.llm.scratch import Scratch
from reckon.llm.text import documents, runs, shingles

PERCENT = 80
#: Texts in a block.
BLOCK = 256
#: Pairs are formed at once among the holders of a shingle that have at most so many partners each.
FEW_PAIRS = 32
#: Texts in a block whose sketches are compared with those of another.
MEETING = 2048
#: The most bits in the sketch of a text.
SKETCH_BITS = 1 << 15
#: About how many values of all sets in a block are compared at once.
_AT_ONCE = 1 << 18
#: The most prefix shingles that two texts may be asked to share.
MOST_SHARED = 32
#: Shingles are counted by part of their hash, in so many cells.
_CELLS = 1 << 21
#: Cells whose counts are added up together.
_ADDED = 1 << 11


def read_shingles(docs: DataFrame, scratch: Scratch):
    """The ``doc_id``, ``row``, number ``n`` of shingles and ``key`` of their set for each
    document, and a broadcast table of how frequent the shingles of all texts are.

    The table holds base-2 logarithms by part of a shingle's hash, and 0 for shingles that
    count as rare. Its size is fixed: in a larger corpus more rare shingles fall on each cell,
    so what most cells hold is taken off, and a shingle must be more frequent to stand out.
    """
    ids = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.uint32)
        for batch in batches:
            sizes, keys = [], []
            for text in batch["text"]:
                own = shingles(text.as_py())
                np.add.at(counts, own % np.uint64(_CELLS), np.uint32(1))
                sizes.append(len(own))
                keys.append(set_key(own))
            none = [pa.nulls(len(batch), x) for x in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *none], names)
            id_type = batch["doc_id"].type
        if counts.any():
            parts = [x.tobytes() for x in counts.reshape(-1, _ADDED)]
            none = [pa.nulls(len(parts), x) for x in (id_type, *[pa.int64()] * 3)]
            yield pa.RecordBatch.from_arrays([*none, pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(_ADDED, np.int64))
        for batch in batches:
            for part, counts in zip(*batch.columns):
                sums[part.as_py()] += np.frombuffer(counts.as_buffer(), np.uint32)
        if sums:
            yield pa.record_batch([pa.array(sums, pa.int32()), pa.array([x.tobytes() for x in sums.values()])], names=["part", "counts"])

    names = ["doc_id", "row", "n", "key", "part", "counts"]
    read = docs.select("doc_id", _row().alias("row"), "text").mapInArrow(counted, f"doc_id {ids}, row long, n long, key long, part int, counts binary")
    read = scratch.write(read, "read")
    signs = scratch.write(read.where("part is null").drop("part", "counts"), "signs")
    sums = np.zeros((_CELLS // _ADDED, _ADDED), np.int64)
    for part, counts in read.where("part is not null").select("part", "counts").repartition("part").mapInArrow(added, "part int, counts binary").collect():
        sums[part] = np.frombuffer(counts, np.int64)
    scratch.drop("read")
    usual = np.median(sums)
    # Rare shingles alone seldom fill a cell by more than this.
    often = np.where(sums > usual + 4 * np.sqrt(usual), sums - usual, 1)
    return signs, docs.sparkSession.sparkContext.broadcast(np.log2(often).astype(np.uint8).ravel())


def set_key(own: np.ndarray) -> int | None:
    """A hash of a sorted shingle set; none if it is empty."""
    return xxhash.xxh64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None


def prefix(own: np.ndarray, table: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """The prefix of a sorted shingle set, and how many of it a similar set must share."""
    n = len(own)
    if not n:
        return own, 1
    often = table[own % np.uint64(_CELLS)]
    order = np.lexsort((own, often))
    least = -(-percent * n // 100)  # shingles that any similar set has in common with it
    shared = np.arange(1, min(MOST_SHARED, least) + 1)
    others = (2.0**often)[order]
    cost = np.cumsum(others)[n - least + shared - 1] / shared
    need = int(shared[cost.argmin()])
    return own[order[: n - least + need]], need


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the similar sets, as pairs of places in ``sets``."""
    common, sizes = _common(sets), np.array([*map(len, sets)])
    similar = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)
    out, left = [], set(range(len(sets)))
    while left:
        reached = [left.pop()]
        for i in reached:
            for j in left.intersection(np.flatnonzero(similar[i]).tolist()):
                left.remove(j)
                reached.append(j)
                out.append((i, j))
    return out


@lru_cache(maxsize=256)
def _shingles(text: str) -> np.ndarray:
    """The shingles of a text; neighbouring pairs often have one text in common."""
    return shingles(text)


def jaccard_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets, not both empty, are similar."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted sets share, counted range by range."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    parts = -(-sum(map(len, sets)) // _AT_ONCE)
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    for some in zip(*(np.split(x, np.searchsorted(x, edges)) for x in sets)):
        values, owners = np.concatenate(some), np.repeat(np.arange(len(some)), [*map(len, some)])
        _, places, counts = np.unique(values, return_inverse=True, return_counts=True)
        several = counts > 1
        number, keep = np.cumsum(several) - 1, several[places]
        columns, owners = number[places[keep]], owners[keep]
        for start in range(0, int(several.sum()), 8192):
            here = (columns >= start) & (columns < start + 8192)
            held = np.zeros((len(sets), 8192), np.float32)
            held[owners[here], columns[here] - start] = 1
            out += held @ held.T
    return out.astype(np.int64)


def parity_sketch(own: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of a set's shingles falls on them.

    Two sets differ in at least as many shingles as their sketches differ in bits. There are
    two to four bits for each shingle, up to :data:`SKETCH_BITS`.
    """
    bits = min(SKETCH_BITS, max(64, 1 << (2 * len(own)).bit_length()))
    odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_be_similar(some: list[tuple], others: list[tuple], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Pairs of places in both lists whose sets may be similar; no similar pair is left out.

    Each text has its group, the size of its set and its sketch. Pairs within a group are
    left out.
    """
    sides = []
    for texts in (some, others):
        roots, sizes, sketches = zip(*texts)
        sides.append((np.array(roots), np.array(sizes), np.array([*map(len, sketches)]), sketches))
    (root, n, width, sketch), (other_root, other_n, other_width, other_sketch) = sides
    for shorter in np.unique(np.concatenate([width, other_width])).tolist():
        # A longer sketch becomes a shorter one if its parts are combined.
        i, j = np.flatnonzero(width >= shorter), np.flatnonzero(other_width >= shorter)
        if not len(i) or not len(j):
            continue
        mine, theirs = (
            np.stack([np.bitwise_xor.reduce(np.frombuffer(all_[x], np.uint64).reshape(-1, shorter // 8)) for x in places]) for all_, places in ((sketch, i), (other_sketch, j))
        )
        step = max(1, (1 << 21) // theirs.size)
        for start in range(0, len(i), step):
            at = i[start : start + step]
            odd = np.bitwise_count(mine[start : start + step, None] ^ theirs).sum(-1, dtype=np.int64)
            differ = np.maximum(odd, abs(n[at, None] - other_n[j]))
            near = (100 + percent) * differ <= (100 - percent) * (n[at, None] + other_n[j])
            near &= (np.minimum(width[at, None], other_width[j]) == shorter) & (root[at, None] != other_root[j])
            for a, b in zip(*np.nonzero(near)):
                yield int(at[a]), int(j[b])


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    ``component_id`` is the least id among the documents reachable by links of
    ``percent`` similarity or more, the document itself included. A text without words,
    or NULL, is linked with nothing. Rows without an id get the id of their group.
    """
    return _grouped_rows(docs, percent).drop("row")


def _row() -> Column:
    """Tells rows apart that have one id but different texts."""
    return F.xxhash64("doc_id", "text")


def _texts(docs: DataFrame, signs: DataFrame, held: DataFrame) -> DataFrame:
    """One text for each ``key`` in ``held``, with its sketch."""
    chosen = F.coalesce(F.min(F.when(F.col("doc_id").isNotNull(), F.col("row"))), F.min("row"))
    rows = signs.groupBy("key").agg(chosen.alias("row")).join(held.select("key").distinct(), "key", "left_semi")
    wanted = docs.select(_row().alias("row"), "text").where(may_hold(set_filter(rows.select("row")), F.col("row")))
    sketch = F.arrow_udf(lambda x: pa.array([parity_sketch(shingles(t.as_py())) for t in x], pa.binary()), "binary")
    return wanted.dropDuplicates(["row"]).join(rows, "row").select("key", "text", sketch("text").alias("sketch"))


def _with_partners(prefixes: DataFrame) -> DataFrame:
    """How many prefix shingles each text shares with the same other texts, if enough for a link.

    ``holders`` stands for a set of texts and ``shingles`` is how many shingles just these
    hold; near copies have hundreds of them. One shuffle brings the holders of a shingle
    together, however many shingles there are.
    """
    # A plain explode would first filter by the length of the prefix, and so compute it twice.
    held = prefixes.select(F.explode_outer("prefix").alias("shingle"), "key", "need", "n")
    same, own = Window.partitionBy("shingle"), Window.partitionBy("key")
    held = held.withColumns({"first": F.min("key").over(same), "last": F.max("key").over(same), "least": F.min("need").over(same)})
    # Copies have one key.
    held = held.where("first <> last").drop("first", "last").distinct()
    held = held.withColumn("holders", F.bit_xor(F.xxhash64("key")).over(same))
    held = held.withColumns({"shared": F.count(F.lit(1)).over(own), "least": F.min(F.least("need", "least")).over(own)})
    return held.where("shared >= least").groupBy("holders", "key", "need", "n").agg(F.count(F.lit(1)).alias("shingles"))


def _crowded(held: DataFrame) -> DataFrame:
    """What is held by texts that would form many pairs, with the number of ``others``: the
    holders of the same shingles that are in other groups (``root``)."""
    same, many = Window.partitionBy("holders"), F.count(F.lit(1))
    others = many.over(same) - many.over(Window.partitionBy("holders", "root"))
    return held.withColumn("others", others).withColumn("usual", F.avg("others").over(same)).where(F.col("usual") > FEW_PAIRS).drop("usual")


def _meet(held: DataFrame, texts: DataFrame, turn: int, percent: int, scratch: Scratch) -> DataFrame:
    """Links between similar texts that share prefix shingles with one text.

    Each shingle names the text that comes first in an order drawn for this ``turn``;
    every text goes to the one that most of its shingles name, if that is in another group.
    """
    order = F.struct(F.xxhash64(F.lit(turn), F.col("key")), F.col("key").alias("centre"), F.col("root").alias("other"))
    first = F.min(order).over(Window.partitionBy("holders"))
    offers = held.select("key", "root", "shingles", first.alias("first")).select("key", "root", "shingles", "first.centre", "first.other")
    offers = offers.where("root <> other").groupBy("key", "centre").agg(F.sum("shingles").alias("count"))
    chosen = scratch.write(offers.groupBy("key").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre")), f"chosen-{turn}")
    around = chosen.groupBy("centre").agg(F.count(F.lit(1)).alias("held")).withColumn("blocks", F.ceil(F.col("held") / BLOCK).cast("int"))
    met = look_up(chosen, around, "centre", chosen.count()).select("centre", F.pmod(F.xxhash64("key"), "blocks").alias("block"), "key")
    met = met.unionByName(met.select("centre", "block", F.col("centre").alias("key")).distinct())
    # Most texts have few partners and don't take part.
    present = set_filter(chosen.select("key").unionByName(chosen.select(F.col("centre").alias("key"))))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in runs(batches, 2):
            keys, found = zip(*rows)
            links = [(keys[i], keys[j]) for i, j in linked([shingles(x) for x in found], percent)]
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    by = ["centre", "block"]
    met = met.join(texts.select("key", "text").where(may_hold(present, F.col("key"))), "key")
    return met.select(*by, "key", "text").repartition(*by).sortWithinPartitions(*by).mapInArrow(compared, "a long, b long")


def _compare_groups(held: DataFrame, texts: DataFrame, total: int, percent: int, scratch: Scratch) -> DataFrame:
    """All links between texts of unlike groups: pairs that share enough prefix shingles, compared in full.

    Each shingle names one of its holders. Texts of one template share most shingles, which
    then name the same text, so such a family meets in few places and a pair's shared
    shingles are counted there instead of being sent one by one. Pairs whose sketches show
    that they differ too much are left out. Texts around one centre are split into blocks,
    those of its largest group apart from the others, as they needn't meet each other.
    """
    same = Window.partitionBy("holders")
    first = F.min(F.struct(F.xxhash64("key"), "key")).over(same)["key"]
    named = held.withColumns({"centre": first, "least": F.min("root").over(same), "most": F.max("root").over(same)}).where("least <> most")
    own = named.groupBy("centre", "key")
    own = scratch.write(own.agg(F.first("root").alias("root"), F.first("need").alias("need"), F.first("n").alias("n"), F.collect_list(F.struct("holders", "shingles")).alias("shingles")), "around")

    around = own.groupBy("centre", "root").count().groupBy("centre").agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.max("count").alias("most"), F.sum("count").alias("held"))
    around = around.where("held > most").select("centre", "held", "largest", F.ceil(F.col("most") / MEETING).alias("inner"), F.ceil((F.col("held") - F.col("most")) / MEETING).alias("outer"))
    # Blocks of the largest group have numbers below 0; every other block meets all blocks.
    inside = F.col("root") == F.col("largest")
    block = F.when(inside, -1 - F.pmod(F.xxhash64("key"), "inner")).otherwise(F.pmod(F.xxhash64("key"), "outer"))
    met = look_up(own, around, "centre", total).join(texts.select("key", "sketch"), "key").withColumn("block", block)
    met = met.withColumn("other", F.explode(F.sequence(F.when(inside, F.lit(0)).otherwise(-F.col("inner")), F.col("outer") - 1)))
    place = ["centre", "low", "high"]
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).select(*place, "block", "key", "need", "root", "n", "sketch", "shingles")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64))
        rows = (row for part in parts for row in zip(*(x.to_pylist() for x in part.columns[:-1]), ([y.to_numpy() for y in x.values.flatten()] for x in part.columns[-1])))
        for (_, low, high), here in groupby(rows, lambda row: row[:3]):
            here = [row[3:] for row in here]
            some, others = ([row[1:] for row in here if row[0] == x] for x in (low, high))
            out = []
            for i, j in may_be_similar([x[2:5] for x in some], [x[2:5] for x in others], percent) if some and others else ():
                if low < high or i < j:
                    (a, need, *_, (mine, many)), (b, least, *_, (theirs, _)) = some[i], others[j]
                    out.append((min(a, b), max(a, b), int(many[np.isin(mine, theirs, assume_unique=True)].sum()), min(need, least)))
            if out:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b", "shared", "need"])

    pairs = met.repartition(*place).sortWithinPartitions(*place).mapInArrow(close, "a long, b long, shared long, need long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need")).where("shared >= need").select("a", "b")

    @F.arrow_udf("boolean")
    def similar(some: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([jaccard_reaches(_shingles(a.as_py()), _shingles(b.as_py()), percent) for a, b in zip(some, others)], pa.bool_())

    pairs = scratch.write(pairs, "pairs")
    scratch.drop("around")
    # Few bytes of pairs may stand for many comparisons, so the pairs are dealt out evenly.
    both = pairs.repartition(int(held.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    both = both.join(texts.select(F.col("key").alias("a"), "text"), "a").join(texts.select(F.col("key").alias("b"), F.col("text").alias("other")), "b")
    return both.where(similar("text", "other")).select("a", "b")


def _grouped_rows(docs: DataFrame, percent: int) -> DataFrame:
    """:func:`near_duplicate_groups` with the ``row`` of each document."""
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signs, table = read_shingles(docs, scratch)

    @F.arrow_udf("n long, key long, need long, prefix array<long>")
    def signed(texts: pa.Array) -> pa.Array:
        sizes, keys, needs, prefixes = [], [], [], []
        for text in texts:
            own = shingles(text.as_py())
            sizes.append(len(own))
            keys.append(set_key(own))
            start, need = prefix(own, table.value, percent)
            needs.append(need)
            prefixes.append(start.view(np.int64))
        columns = [pa.array(x, pa.int64()) for x in (sizes, keys, needs)] + [pa.array(prefixes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["n", "key", "need", "prefix"])

    held = scratch.write(_with_partners(docs.select(signed("text").alias("x")).select("x.*")), "partners")
    signed_rows = signs.where("key is not null")
    texts = scratch.write(_texts(docs, signed_rows, held), "texts")

    total, turn, before = held.count(), 0, float("inf")
    grouped = held.withColumn("root", F.col("key"))
    crowded = scratch.write(_crowded(grouped), "crowded-0")
    links = None
    # Go on as long as a turn leaves less than half of the pairs.
    while 0 < (pairs := crowded.agg(F.sum("others")).first()[0] or 0) < before / 2:
        met = scratch.write(_meet(crowded, texts, turn, percent, scratch), f"met-{turn}")
        links, before, turn = met if links is None else links.unionByName(met), pairs, turn + 1
        roots = components(links).withColumnRenamed("node", "key")
        grouped = scratch.write(held.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")), f"grouped-{turn}")
        crowded = scratch.write(_crowded(grouped), f"crowded-{turn}")
        if turn > 1:
            scratch.drop(f"grouped-{turn - 1}")
    last = _compare_groups(grouped, texts, total, percent, scratch)
    groups = components(last if links is None else links.unionByName(last)).withColumnRenamed("node", "key")

    many = F.count(F.lit(1)).alias("held")
    rows = signs.count()
    ids = signed_rows.groupBy("key").agg(F.min("doc_id").alias("least"), many)
    ids = ids.join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = look_up(ids.withColumnRenamed("held", "copies"), ids.groupBy("root").agg(F.min("least").alias("component_id"), many), "root", rows)
    named = named.select("key", "component_id", F.col("copies").alias("held"))
    labelled = look_up(signed_rows, named, "key", rows).unionByName(signs.where("key is null"), allowMissingColumns=True)
    return labelled.select("doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return near_duplicate_groups(documents(spark, source_dir).select("doc_id", "text"))


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The document with the least id of each group of near duplicates; those without an id stay."""
    gone = _grouped_rows(docs, percent).where("doc_id <> component_id").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", _row()).join(gone, "_row", "left_anti").select(*docs.columns)
