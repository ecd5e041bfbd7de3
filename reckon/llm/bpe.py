"""Byte-level BPE: encode texts to token ids and decode ids to texts.

A text is split into words by the vocabulary's pattern, and each word is merged on its
own. A short word is held as a contiguous array of parts beside the ranks of adjacent
pairs: the array is scanned for the lowest rank, the boundary between those two parts
is deleted and the ranks on both sides are refreshed, until no pair can merge. For the
few bytes of a word a scan is cheaper than keeping a queue, and numpy does it for all
new words of a batch at once. Long words use a queue, so their time doesn't grow with
the square of their length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.text import documents, groups

#: How byte-level vocabularies split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Finds characters beyond Latin.
_WIDE = re.compile("[\u0530-\U0010ffff]").search
VOCABULARY = "byte_bpe_50k.json"
#: Bytes of a short word.
_SHORT = 32
#: Pieces whose ids a worker remembers.
_REMEMBERED = 1 << 17
#: The rank of a pair that doesn't merge.
_NEVER = (1 << 31) - 1
#: Stands after a word's last part.
_PAST = -1


def vocabulary_file() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(1)
def _wide_split():
    """Splits texts with characters beyond Latin.

    ``regex`` knows letters that Python's older Unicode tables don't. Vocabularies were
    made with older tables, to which these aren't letters.
    """
    blocks = [map(chr, range(i, i + 0x800)) for i in range(0, 0x110000, 0x800) if i != 0xD800]
    late = "".join(y for block in blocks for y in regex.findall(r"\p{L}", "".join(x for x in block if unicodedata.category(x) == "Cn")))
    letters = rf"[\p{{L}}--[{late}]]" if late else r"\p{L}"
    return regex.compile("(?V1)" + PATTERN.replace(r"?\p{L}", f"?{letters}").replace(r"\p{L}\p{N}]", rf"\p{{N}}{letters}]")).findall


class Codec:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file's content."""

    def __init__(self, content: str):
        file = json.loads(content)
        letters, ids = _byte_letters(), file["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.tokens = [b""] * (1 + max(*ids.values(), *self.special.values(), 0))
        for token, i in ids.items():
            self.tokens[i] = bytes(map(letters.__getitem__, token))
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [x if isinstance(x, list) else x.split(" ") for x in file["model"]["merges"]]
        #: The rank of each pair of adjacent ids that merges, and the merged id of each rank.
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        pairs = np.array([(a << 32 | b, rank) for (a, b), rank in self.ranks.items()] or [(-1, _NEVER)], np.int64)
        self._pairs, self._pair_ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self._byte_ids, self._merged = np.array(self.byte_ids, np.int32), np.array(self.merged, np.int32)
        self._split = regex.compile(PATTERN).findall
        self._apart = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")").split if self.special else None
        #: The ids of pieces seen before, as bytes of 32-bit numbers.
        self._known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The words of ``text`` that are merged on their own."""
        return (_wide_split() if _WIDE(text) else self._split)(text)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], _NEVER).astype(np.int32)

    def _scan(self, words: list[bytes]) -> list[bytes]:
        """Merge short words of one length, a row of ``parts`` for each."""
        n, width = len(words), len(words[0])
        parts = np.full((n, width + 1), _PAST, np.int32)
        parts[:, :width] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)].reshape(n, width)
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        columns, rows = np.arange(width), np.arange(n)
        held, own = parts, ranks
        while True:
            at = own.argmin(1)
            lowest = own[np.arange(len(rows)), at]
            if (done := lowest == _NEVER).any():
                parts[rows[done]] = held[done]
                held, own, at, lowest, rows = held[~done], own[~done], at[~done], lowest[~done], rows[~done]
            if not len(rows):
                left = parts != _PAST
                ids, ends = parts[left].tobytes(), (4 * left.sum(1).cumsum()).tolist()
                return [ids[start:end] for start, end in zip([0, *ends], ends)]
            # Deleting the boundary moves all parts after it one place to the left.
            moved, each = columns > at[:, None], np.arange(len(rows))
            np.copyto(held[:, :-1], held[:, 1:].copy(), where=moved)
            held[each, at] = self._merged[lowest]
            np.copyto(own[:, :-1], own[:, 1:].copy(), where=moved[:, :-1])
            own[:, -1] = _NEVER
            before = np.maximum(at - 1, 0)
            own[each, before] = self._ranks(held[each, before], held[each, before + 1])
            own[each, at] = self._ranks(held[each, at], held[each, at + 1])

    def _queue(self, word: bytes) -> bytes:
        """Merge one long word."""
        parts = [self.byte_ids[b] for b in word]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]

        def entry(i: int) -> tuple[int, int]:
            return self.ranks.get((parts[i], parts[after[i]]), _NEVER) if i >= 0 and after[i] >= 0 else _NEVER, i

        waiting = [x for x in map(entry, range(len(parts))) if x[0] < _NEVER]
        heapify(waiting)
        while waiting:
            lowest, i = heappop(waiting)
            if parts[i] < 0 or entry(i)[0] != lowest:  # one of the two has merged since
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = self.merged[lowest], _PAST, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for x in map(entry, (before[i], i)):
                if x[0] < _NEVER:
                    heappush(waiting, x)
        return np.array([x for x in parts if x >= 0], np.int32).tobytes()

    def _merge(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word."""
        out, short = {}, defaultdict(list)
        for word in words:
            data = word.encode()
            if len(data) <= _SHORT:
                short[len(data)].append((word, data))
            else:
                out[word] = self._queue(data)
        for same in short.values():
            names, data = zip(*same)
            out.update(zip(names, self._scan(data)))
        return out

    def _pieces(self, text: str) -> list[str]:
        """Pieces that can be encoded on their own: what lies between single spaces, with
        the space before it, or the words of the text if it has longer runs of spaces."""
        if "  " in text:
            return self.split(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; strings of special tokens in it become those tokens."""
        pieces = []
        for text in texts:
            if any(x in text for x in self.special):
                pieces.append([y for x in self._apart(text) for y in ([x] if x in self.special else self._pieces(x))])
            else:
                pieces.append(self._pieces(text))
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        known = self._known
        known.update((x, np.int32(i).tobytes()) for x, i in self.special.items())
        new = set(chain.from_iterable(pieces)).difference(known)
        # Most pieces are one word; the others are put together from theirs.
        single = {x for x in new if x.lstrip(" ").isalpha() and not _WIDE(x)}
        others = {x: self.split(x) for x in new - single}
        known.update(self._merge(single.union(*others.values()).difference(known)))
        known.update([(x, b"".join(map(known.__getitem__, found))) for x, found in others.items()])
        return [np.frombuffer(b"".join(map(known.__getitem__, x)), np.int32) for x in pieces]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(2)
def codec(content: str) -> Codec:
    """One codec for each vocabulary in a Python worker."""
    return Codec(content)


def shared_vocabulary(spark: SparkSession, path: str | None = None):
    """A broadcast of a vocabulary file's content (a few MB), so that only the driver needs the file."""
    with open(path or vocabulary_file(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoded(own: Codec, texts: pa.Array) -> list[np.ndarray]:
    """The ids of each text; only a few texts at a time are turned into Python strings."""
    parts = groups(pc.utf8_length(texts).fill_null(0).to_pylist())
    return [ids for part in parts for ids in own.encode([x or "" for x in texts[part].to_pylist()])]


def _lists(ids: list[np.ndarray]) -> pa.Array:
    """An Arrow array of lists."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``ids``, replacing one of that name.

    A NULL or empty text has no tokens.
    """
    content = shared_vocabulary(docs.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _lists(_encoded(codec(content.value), texts))

    return docs.withColumn(ids, encoded(F.col(text)))


def decode_tokens(docs: DataFrame, vocabulary: str | None = None, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in column ``text``; NULL ids give an empty text."""
    content = shared_vocabulary(docs.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        decode, flat = codec(content.value).decode, lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([decode(flat[start:end].tolist()) for start, end in zip([0, *ends[:-1]], ends)], pa.string())

    return docs.withColumn(text, decoded(F.col(ids)))


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """:func:`encode_texts` and :func:`decode_tokens` in one pass.

    Spark would encode twice if the decoder and others read a column of ids.
    """
    content = shared_vocabulary(docs.sparkSession, vocabulary)

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(content.value)
        found = _encoded(own, texts)
        back = pa.array([own.decode(x.tolist()) for x in found], pa.string())
        return pa.StructArray.from_arrays([_lists(found), back], ["ids", "text"])

    return docs.withColumn("_both", both(F.col(text))).withColumns({ids: F.col("_both.ids"), decoded: F.col("_both.text")}).drop("_both")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the SHA-256 of its ids and of their decoded text."""
    return encode_and_decode(docs, vocabulary, ids="_ids", decoded="_decoded").withColumns(
        {
            "n_tokens": F.size("_ids").cast("long"),
            "ids_sha256": F.sha2(F.array_join(F.col("_ids").cast("array<string>"), ","), 256),
            "decoded_sha256": F.sha2("_decoded", 256),
        }
    ).drop("_ids", "_decoded")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count and digests of its tokens and decoded text."""
    return round_trip(documents(spark, source_dir).select("doc_id", "text")).drop("text")
