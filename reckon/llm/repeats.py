"""Remove long passages that occur more than once, found with suffix arrays.

A passage of 200 bytes can repeat anywhere, at any offset, within a document or across
the corpus. Every 200-byte string has an anchor: the 32 bytes in it with the least hash.
Equal strings have equal anchors, so the corpus is cut into segments of neighbouring
strings with one anchor, and all segments of an anchor meet in one task. Anchors that
occur once, which are most, are left out before any text is shuffled.

A passage that very many documents share would bring all their segments to one task. The
segments of such an anchor are split into their 200-byte strings, each with a hash of its
own; those that occur once are left out, and a task sends no string more than twice,
since further copies of it are known to be repeats. Such anchors are known by filters of
a fixed size. An anchor that these take for a common one by mistake is split as well, in
every task alike, which costs time but changes no result.

For the segments of a task an enhanced suffix array is built: the sorted suffixes and
the length each has in common with the one before. A scan with a stack visits its
common-prefix intervals, each a string with all places where it occurs; if these places
differ in the byte to the left, the string is a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.graph import in_filter, set_filter
from reckon.llm.text import documents, runs
from reckon.sources.sinks import work_dir, write_and_read

LENGTH = 200
_ANCHOR = 32
#: Bytes of segments that are sorted at once, but for the last anchor's.
_BATCH = 1 << 20
#: Segments of one anchor that may meet in a task; a long one counts once more for every _LONG strings.
_MEETING = 2048
_LONG = 256
#: Digests that a task remembers, to tell what it has sent twice.
_REMEMBERED = 1 << 18
#: Bytes of suffixes that are copied to be compared; where they take more, as in long
#: periodic runs, suffixes are sorted by their places.
_COPIED = 1 << 26
#: Bits of each filter of anchors or strings, 8 MB.
_FILTER_BITS = 1 << 26
#: The first bit of an anchor's hash that each of the two filters of common anchors looks at.
_LOOKED_AT = (0, 26)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on."""
    h = data.astype(np.uint64)
    for width in (1, 2, 4):
        h = h[:-width] | h[width:] << np.uint64(8 * width)
    for width, odd in zip((8, 16), _ODD):
        h = (h ^ h >> np.uint64(31)) * odd
        h = h[:-width] * _ODD[2] + h[width:]
    h = (h ^ h >> np.uint64(29)) * _ODD[0]
    return h ^ h >> np.uint64(32)


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    hashes = _anchor_hashes(data)
    for width in _doubled(_ANCHOR, length):
        hashes = hashes[:-width] * _ODD[1] + (hashes[width:] ^ hashes[width:] >> np.uint64(32))
    return hashes


def segments(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of a text: anchor hash, first place, number of ``length``-byte strings,
    and whether the anchor occurs in it more than once."""
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(0, bool)
    hashes, span = _anchor_hashes(data), length - _ANCHOR + 1
    least, width = hashes, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: len(least) - span + width], least[span - width :])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    counts = np.diff(np.r_[starts, len(least)])
    anchors, held = least[starts], counts + span - 1
    first = np.cumsum(held) - held
    places = np.arange(held.sum()) + np.repeat(starts - first, held)
    found = np.add.reduceat(hashes[places] == np.repeat(anchors, held), first, dtype=np.int64)
    return anchors, starts, counts, found > 1


def maximal_repeats(common: list[int], left: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The maximal repeats of a suffix array: length, first and last rank of its places.

    ``common[i]`` is what suffixes ``i - 1`` and ``i`` have in common, ``left[i]`` the byte
    before suffix ``i``. Longer repeats come before those that they lie in.
    """
    stack: list[list] = []  # length, first rank, whether left bytes differ
    for i in range(1, len(common) + 1):
        now = common[i] if i < len(common) else 0
        first, differ = i - 1, False
        while stack and stack[-1][0] > now:
            length, first, unlike = stack.pop()
            differ = differ or unlike
            if differ:
                yield length, first, i - 1
        if now >= least:
            differ = differ or left[i] != left[i - 1]
            if stack and stack[-1][0] == now:
                stack[-1][2] = stack[-1][2] or differ
            else:
                stack.append([now, first, differ])


def repeated_spans(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of the places of all maximal repeats in distinct ``texts``.

    A place that starts several repeats is given once, with the longest.
    """
    sizes = np.array([*map(len, texts)])
    offsets, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(texts), np.uint8)
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[owner] + start
    # Suffixes that differ within the first bytes need no order among each other, so a
    # hash of these bytes comes first. What stands before a segment is unknown.
    hashes = _string_hashes(data, length)
    left = np.where(start > 0, data[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    order = np.argsort(hashes[at], kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(hashes[at[order]]) != 0])
    # If one byte stands before all suffixes of a group, each string in it goes on to the left.
    differ = np.minimum.reduceat(left[order], first) != np.maximum.reduceat(left[order], first)
    order = order[np.repeat(differ, np.diff(np.r_[first, len(order)]))]
    if (sizes[owner[order]] - start[order]).sum() > _COPIED:
        codes = np.concatenate([np.append(np.frombuffer(x, np.uint8) + np.int64(len(texts)), i) for i, x in enumerate(texts)])
        owner, start = np.repeat(np.arange(len(texts)), sizes + 1), np.arange(len(codes)) - np.repeat(offsets + np.arange(len(texts)), sizes + 1)
        left = np.where(start > 0, np.roll(codes, 1), -1 - np.arange(len(codes)))
        order, common = suffix_array(codes)
    else:
        whole = [texts[o][s:] for o, s in zip(owner[order].tolist(), start[order].tolist())]
        rank = sorted(range(len(order)), key=whole.__getitem__)
        order, whole = order[rank], [whole[i] for i in rank]
        common = [0, *map(_shared, whole, whole[1:])]
    owners, starts = owner[order].tolist(), start[order].tolist()
    untold = [*range(len(order) + 1)]  # for each rank, one from which to look on for the next without a repeat
    for size, first, last in maximal_repeats(common, left[order].tolist(), length):
        i = _next(untold, first)
        while i <= last:
            yield owners[i], starts[i], starts[i] + size
            untold[i] = i + 1
            i = _next(untold, i)


def _next(untold: list[int], i: int) -> int:
    """The first rank from ``i`` on that leads to itself; shortens the way to it."""
    while untold[i] != i:
        untold[i] = untold[untold[i]]
        i = untold[i]
    return i


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The places of the sorted suffixes, and what each has in common with the one before.

    Suffixes are ranked by their first 1, 2, 4, ... codes, so nothing is copied. The last
    code of each text must occur once; then common prefixes end with the texts.
    """
    n, width = len(codes), 1
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    while True:
        pairs = rank * (n + 1)
        pairs[:-width] += rank[width:] + 1
        order = np.argsort(pairs, kind="stable")
        rank[order] = np.cumsum(np.r_[0, np.diff(pairs[order]) != 0])
        if rank[order[-1]] == n - 1:
            break
        width *= 2
    # A suffix has at most one code less in common with its neighbour than the suffix before it in the text.
    common, before, values, size = [0] * n, np.r_[-1, order[:-1]][rank].tolist(), codes.tolist(), 0
    for i, (j, at) in enumerate(zip(before, rank.tolist())):
        if j < 0:
            size = 0
            continue
        while max(i, j) + size < n and values[i + size] == values[j + size]:
            size += 1
        common[at] = size
        size = max(size - 1, 0)
    return order, common


def _doubled(width: int, length: int) -> Iterator[int]:
    """Steps by which hashes of ``width`` bytes grow into those of ``length`` bytes."""
    while width < length:
        step = min(width, length - width)
        yield step
        width += step


def _shared(a: bytes, b: bytes) -> int:
    """The length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax())


def _sent_twice(sent: dict[bytes, int], data: bytes) -> bool:
    """Whether ``data`` was sent twice before; if not, it counts as sent now."""
    digest = xxhash.xxh3_128_digest(data)
    before = sent.get(digest, 0)
    if before < 2:
        if len(sent) >= _REMEMBERED:
            sent.clear()
        sent[digest] = before + 1
    return before == 2


def _common_anchors(anchors: DataFrame) -> list:
    """Broadcast filters of the anchors in ``anchors``, for :func:`_is_common`."""
    return [set_filter(anchors.select(F.shiftright("anchor", first).alias("bits")), _FILTER_BITS) for first in _LOOKED_AT]


def _is_common(common: list, anchors: np.ndarray) -> np.ndarray:
    """Which anchors all filters hold; always true for those that were put in."""
    values = anchors.view(np.int64)
    return np.logical_and.reduce([in_filter(held.value, values >> first) for held, first in zip(common, _LOOKED_AT)])


def _common_strings(docs: DataFrame, common: list, length: int) -> DataFrame:
    """``string``: hashes of the strings that occur twice or more in segments of ``common`` anchors."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            for text in batch["text"]:
                text = (text.as_py() or "").encode()
                anchors, starts, counts, _ = segments(np.frombuffer(text, np.uint8), length)
                held, found = np.flatnonzero(_is_common(common, anchors)), []
                for start, n in zip(starts[held].tolist(), counts[held].tolist()):
                    data = text[start : start + n + length - 1]
                    if not _sent_twice(sent, data):
                        hashes, times = np.unique(_string_hashes(np.frombuffer(data, np.uint8), length), return_counts=True)
                        found += [hashes, hashes[times > 1]]
                if found:
                    yield pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], names=["string"])

    return docs.select("text").mapInArrow(listed, "string long").groupBy("string").count().where("count > 1").select("string")


def pieces(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The parts of all texts in which strings may be repeated: ``anchor``, ``key``, ``start``,
    ``stop`` and ``data``. Equal strings are in pieces of one anchor. A piece without data
    is known to be repeated."""

    def listed(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            anchors, _, counts, again = segments(np.frombuffer((text.as_py() or "").encode(), np.uint8), length)
            out.append(np.repeat(anchors, 1 + again + counts // _LONG).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    anchors = docs.select(F.explode(F.arrow_udf(listed, "array<long>")("text")).alias("anchor")).groupBy("anchor").count().where("count > 1")
    anchors = write_and_read(anchors, f"{work_dir(docs.sparkSession, 'repeats')}/anchors")
    several = set_filter(anchors.select("anchor"), _FILTER_BITS)
    common = _common_anchors(anchors.where(F.col("count") > _MEETING))
    strings = set_filter(_common_strings(docs, common, length), _FILTER_BITS) if common[0].value.any() else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: dict[bytes, int] = {}
        sent: dict[bytes, int] = {}
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = (text.as_py() or "").encode()
                anchors, starts, counts, _ = segments(np.frombuffer(text, np.uint8), length)
                held = np.flatnonzero(in_filter(several.value, anchors))
                split = _is_common(common, anchors[held]).tolist()
                for anchor, start, n, apart in zip(anchors[held].view(np.int64).tolist(), starts[held].tolist(), counts[held].tolist(), split):
                    stop = start + n + length - 1
                    data = text[start:stop]
                    if not apart:
                        rows.append((anchor, key, start, stop, data))
                    elif _sent_twice(whole, data):
                        rows.append((key, key, start, stop, None))
                    else:
                        rows += split_up(key, start, data, sent)
                if len(rows) > 20_000:
                    yield _table(rows, _PIECES)
                    rows = []
            if rows:
                yield _table(rows, _PIECES)

    def split_up(key: int, start: int, data: bytes, sent: dict[bytes, int]) -> list[tuple]:
        """The repeated strings of a segment, and the places of those that were sent twice."""
        hashes, rows, known = _string_hashes(np.frombuffer(data, np.uint8), length), [], []
        held = np.flatnonzero(in_filter(strings.value, hashes))
        for i, anchor in zip(held.tolist(), hashes[held].view(np.int64).tolist()):
            string = data[i : i + length]
            if not _sent_twice(sent, string):
                rows.append((anchor, key, start + i, start + i + length, string))
            elif known and i <= known[-1][1]:
                known[-1][1] = i + length
            else:
                known.append([i, i + length])
        return rows + [(key, key, start + first, start + last, None) for first, last in known]

    return docs.select("key", "text").mapInArrow(cut, "anchor long, key long, start long, stop long, data binary")


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The places of all strings of ``length`` bytes or more that occur twice or more.

    ``docs`` has ``key`` (a 64-bit number for each distinct row) and ``text``; returns
    ``key``, ``start`` and ``stop`` in bytes of UTF-8. Places that overlap in a segment are
    joined, and a repeat that is longer than a segment is given in overlapping parts.
    NULL texts have no bytes.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[bytes, list[tuple[int, int]]] = {}
        total, spans = 0, []
        for _, rows in runs(batches, 1):
            own: dict[bytes, list[tuple[int, int]]] = {}
            for key, start, stop, data in rows:
                if data is None:
                    spans.append((key, start, stop))
                else:
                    own.setdefault(data, []).append((key, start))
            if len(own) == 1 and len(at := [*own.values()][0]) > 1:
                # Equal segments: the whole of them is one maximal repeat.
                size = len([*own][0])
                spans += [(key, start, start + size) for key, start in at]
            else:
                places.update(own)
                total += sum(map(len, own))
            if total > _BATCH:
                spans += _spans(places, length)
                places, total = {}, 0
            if len(spans) > 20_000:
                yield _table(spans, _SPANS)
                spans = []
        if places:
            spans += _spans(places, length)
        if spans:
            yield _table(spans, _SPANS)

    return pieces(docs, length).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(found, "key long, start long, stop long")


_PIECES = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()), ("data", pa.binary())])
_SPANS = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [()] * len(schema)
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, schema.types)], schema=schema)


def _spans(places: dict[bytes, list[tuple[int, int]]], length: int) -> list[tuple[int, int, int]]:
    """The repeats among distinct segments, at all places where each of them stands."""
    texts = [*places]
    out = [(key, start, start + len(data)) for data, at in places.items() if len(at) > 1 for key, start in at]
    # Overlapping places are joined; a gap keeps those of neighbouring texts apart.
    first = np.cumsum([0, *(len(x) + 1 for x in texts)])
    edges = np.zeros(first[-1] + 1, np.int64)
    for i, start, stop in repeated_spans(texts, length):
        edges[first[i] + start] += 1
        edges[first[i] + stop] -= 1
    changes = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    for i, start, stop in zip((np.searchsorted(first, changes[::2], "right") - 1).tolist(), changes[::2].tolist(), changes[1::2].tolist()):
        if len(places[texts[i]]) == 1:
            key, before = places[texts[i]][0]
            out.append((key, before + start - int(first[i]), before + stop - int(first[i])))
    return out


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without the bytes of repeated strings, whichever copy they are in.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``: what
    is left, as bytes, since a cut may fall within a character. Equal rows are repeats
    of each other. A NULL text is empty.
    """
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    spans = repeats(rows.select(F.col("_key").alias("key"), "text"), length)
    spans = spans.groupBy(F.col("key").alias("_own")).agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(texts, spans):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for x in at.as_py() or []:
                edges[x["start"]] += 1
                edges[x["stop"]] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
            out.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        columns = [*zip(*out)] or [()] * 4
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(columns, kinds)], [x for x, _ in kinds])

    joined = rows.join(spans, F.col("_key") == F.col("_own"), "left").withColumn("_cut", without("text", "_spans"))
    return joined.withColumns({x: F.col(f"_cut.{x}") for x in ("n_bytes", "n_removed", "n_spans", "kept")}).drop("_key", "_own", "_spans", "_cut")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    cut = remove_repeats(documents(spark, source_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
