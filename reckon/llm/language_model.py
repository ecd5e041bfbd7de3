"""Score texts with a log-bilinear language model.

The model predicts a word from the two before it: their vectors, each weighted by its
place, add up to a predicted vector, and a word's score is its product with that vector
plus a bias. It is trained with noise-contrastive estimation, which tells real words
from drawn ones and needs no sum over the vocabulary. Scoring does need that sum, for
true probabilities. The score is a sum over the two places, so its exponential is a
product, and one matrix product gives the sum for every pair of context words.

Every word of the corpus has a probability of its own, in two factors: that of its class
in this context, and that of the word within its class. The most frequent words are classes
of their own. All others are classed by their last letters, which tell much about the
language and the part of speech, and divide their class by their counts. So the model's
tables have a fixed size while its vocabulary grows with the corpus. Counts cover every
training text; those of frequent words travel to all tasks, those of the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.text import documents, folded_words, groups
from reckon.sources.sinks import work_dir, write_and_read

#: Stands for the end of a text among the hashes of words.
END = np.uint64(0)
#: Classes of words by their last letters; the low bits of a word's number hold its class.
ENDINGS = 512
#: Words whose numbers a process remembers.
_REMEMBERED = 1 << 18
_SLICES = 32


@dataclass(frozen=True)
class Settings:
    """``vocabulary`` words are classes of their own, and the counts of ``frequent`` words
    are sent to all tasks; both bound what is broadcast. Each task takes ``noise`` drawn
    words for every ``batch`` of real ones and trains on ``task_tokens`` or more in all.
    The texts are dealt into ``rounds``, each of which starts from the mean of the last."""

    vocabulary: int = 1535
    frequent: int = 1 << 17
    dimensions: int = 32
    noise: int = 64
    batch: int = 4096
    rate: float = 0.1
    seed: int = 11
    rounds: int = 3
    task_tokens: int = 4_000_000


class _Numbers(dict):
    """The number of each word: a hash whose low bits are the class of its ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word) // ENDINGS * ENDINGS + xxhash.xxh64_intdigest(word[-3:]) % ENDINGS
        return found


_NUMBERS = _Numbers()


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens of all texts, each text closed by :data:`END`, and how many each has."""
    found = [folded_words(x) for x in texts]
    each = [np.append(np.fromiter(map(_NUMBERS.__getitem__, x), np.uint64, len(x)), END) for x in found]
    return np.concatenate(each), np.array([*map(len, each)])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` of every token in ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            texts = batch[0].to_pylist()
            for part in groups([len(x or "") for x in texts], len(texts), 1 << 23):
                held.append(tokens(texts[part])[0])
                if sum(map(len, held)) > 1 << 21:
                    yield _counts(held)
                    held = []
        if held:
            yield _counts(held)

    return docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: list[np.ndarray]) -> pa.RecordBatch:
    words, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])


class Lexicon:
    """The frequent words of a corpus with their counts, and the classes of the model.

    The first :data:`ENDINGS` classes hold the words of one ending, each of the others one
    frequent word. ``endings`` are the tokens and distinct words of each ending.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, settings: Settings):
        order = np.lexsort((words, -counts))
        classes = (words % ENDINGS).astype(np.int64)
        own = order[: settings.vocabulary]
        known = np.stack([np.bincount(classes[own], x, ENDINGS) for x in (counts[own], None)])
        #: What the words of an ending divide among them: their counts and one more for each, and one for all unknown words.
        self.divided = (endings - known).sum(0) + 1
        classes[own] = ENDINGS + np.arange(len(own))
        by_number = np.argsort(words)
        self.words, self.counts, self.classes = words[by_number], counts[by_number], classes[by_number]
        share = np.append(self.divided, counts[own]).astype(float)
        self.share = share / share.sum()

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its count or -1 for a word that isn't frequent."""
        endings = (words % ENDINGS).astype(np.int64)
        if not len(self.words):
            return endings, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        return np.where(found, self.classes[at], endings), np.where(found, self.counts[at], -1)


def contexts(entries: np.ndarray, sizes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries two and one before each token; before a text stands that of its end."""
    first = np.cumsum(sizes) - sizes
    one, two = np.roll(entries, 1), np.roll(entries, 2)
    one[first] = two[first] = start
    two[(first + 1)[sizes > 1]] = start
    return two, one


class Model:
    """Vectors of context and predicted words, weights of the two places, and biases."""

    def __init__(self, lexicon: Lexicon, settings: Settings):
        random, n = np.random.default_rng(settings.seed), len(lexicon.share)
        self.context = random.normal(0, 0.1, (n, settings.dimensions)).astype(np.float32)
        self.word = random.normal(0, 0.1, (n, settings.dimensions)).astype(np.float32)
        self.place = np.ones((2, settings.dimensions), np.float32)
        self.bias = np.log(lexicon.share).astype(np.float32)[:, None]
        #: The squares of all steps so far, for each parameter.
        self.past = [np.zeros_like(x) for x in (self.context, self.word, self.place, self.bias)]

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.word, self.place, self.bias, *self.past]

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.parts()])

    def load(self, values: np.ndarray) -> Model:
        for x in self.parts():
            x[:], values = values[: x.size].reshape(x.shape), values[x.size :]
        return self

    def train(self, two: np.ndarray, one: np.ndarray, words: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, rate: float) -> None:
        """One step of noise-contrastive estimation; ``noise`` are drawn entries, shared by all
        words of the step, and ``log_noise`` is the logarithm of how often each entry is drawn."""
        a, b, own, other = self.context[two], self.context[one], self.word[words], self.word[noise]
        predicted = a * self.place[0] + b * self.place[1]
        real = np.einsum("ij,ij->i", predicted, own) + self.bias[words, 0] - log_noise[words]
        drawn = predicted @ other.T + (self.bias[noise, 0] - log_noise[noise])
        up, down = 1 / (1 + np.exp(real)), -1 / (1 + np.exp(-drawn))
        back = up[:, None] * own + down @ other
        rows = np.concatenate([two, one])
        _climb(self.context, self.past[0], rows, np.concatenate([back * self.place[0], back * self.place[1]]), rate)
        rows = np.concatenate([words, noise])
        _climb(self.word, self.past[1], rows, np.concatenate([up[:, None] * predicted, down.T @ predicted]), rate)
        _climb(self.place, self.past[2], np.arange(2), np.stack([(back * a).sum(0), (back * b).sum(0)]), rate)
        _climb(self.bias, self.past[3], rows, np.concatenate([up, down.sum(0)])[:, None], rate)

    def normalised(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each word by the word two before and one before, and the logarithm of
        the sum over all words for each such pair."""
        far = (self.context * self.place[0]) @ self.word.T
        near = (self.context * self.place[1]) @ self.word.T + self.bias[:, 0]
        top_far, top_near = far.max(1, keepdims=True), near.max(1, keepdims=True)
        return far, near, np.log(np.exp(far - top_far) @ np.exp(near - top_near).T + 1e-30) + top_far + top_near.T


def _climb(values: np.ndarray, past: np.ndarray, rows: np.ndarray, steps: np.ndarray, rate: float) -> None:
    """Add the sum of each row's steps, divided by the size of its steps so far."""
    order = np.argsort(rows, kind="stable")
    found = rows[order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    total, found = np.add.reduceat(steps[order], first), found[first]
    past[found] += total**2
    values[found] += rate * total / np.sqrt(past[found] + 1e-6)


def train_model(docs: DataFrame, lexicon, total: int, settings: Settings = Settings()) -> np.ndarray:
    """The parameters of a model of ``docs``, which have ``total`` tokens; ``lexicon`` is a broadcast :class:`Lexicon`.

    In each round every task trains on its texts from the last round's parameters, and
    the mean of the tasks' results, weighted by their tokens, is the next. Small partitions
    are put together, so the result hardly depends on how the table is split. Slices of the
    parameters are added up on the executors, so one model a round reaches the driver.
    """
    session = docs.sparkSession.sparkContext
    parameters = Model(lexicon.value, settings).flat()
    tasks = max(1, -(-total // (settings.task_tokens * settings.rounds)))
    for turn in range(settings.rounds):
        part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(settings.rounds)) == turn).coalesce(tasks)
        parameters = _train_round(part, lexicon, session.broadcast(parameters), settings, turn)
    return parameters


def _train_round(docs: DataFrame, lexicon, start, settings: Settings, turn: int) -> np.ndarray:
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, random, seen = Model(lexicon.value, settings).load(start.value), np.random.default_rng(settings.seed + turn), 0
        share = lexicon.value.share
        steps, log_noise = np.cumsum(share), np.log(settings.noise * share).astype(np.float32)
        end = int(lexicon.value.find(np.array([END]))[0][0])
        for batch in batches:
            texts = batch[0].to_pylist()
            for part in groups([len(x or "") for x in texts], len(texts)):
                numbers, sizes = tokens(texts[part])
                words, _ = lexicon.value.find(numbers)
                two, one = contexts(words, sizes, end)
                for i in range(0, len(words), settings.batch):
                    at = slice(i, i + settings.batch)
                    noise = np.minimum(np.searchsorted(steps, random.random(settings.noise)), len(share) - 1)
                    own.train(two[at], one[at], words[at], noise, log_noise, settings.rate)
                seen += len(words)
        if seen:
            yield _slices({i: (seen, x * np.float32(seen)) for i, x in enumerate(np.array_split(own.flat(), _SLICES))})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for i, seen, values in zip(*(x.to_pylist() for x in batch.columns)):
                before = total.get(i, (0, np.float64(0)))
                total[i] = before[0] + seen, before[1] + np.frombuffer(values, np.float32)
        if total:
            yield _slices({i: (seen, x.astype(np.float32)) for i, (seen, x) in total.items()})

    schema = "slice int, seen long, values binary"
    rows = docs.mapInArrow(trained, schema).repartition("slice").mapInArrow(added, schema).orderBy("slice").collect()
    if not rows:
        return start.value
    return np.concatenate([np.frombuffer(x["values"], np.float32) / x["seen"] for x in rows]).astype(np.float32)


def _slices(of: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    seen, values = zip(*of.values())
    return pa.record_batch([pa.array(of.keys(), pa.int32()), pa.array(seen, pa.int64()), pa.array([x.tobytes() for x in values], pa.binary())], names=["slice", "seen", "values"])


def score_texts(docs: DataFrame, training: Column, settings: Settings = Settings()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the log10 probability of each whole text.

    ``training`` tells which rows to learn from. Words are compared without the case of
    A-Z, and the end of a text counts as a token, so a NULL or empty text has one.
    Returns the columns of ``docs`` but the text, and ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (by word counts alone, one added
    to each) and ``score`` (by the model).
    """
    spark, session = docs.sparkSession, docs.sparkSession.sparkContext
    folder = work_dir(spark, "language-model")
    learned = docs.where(training).select("text")
    counts = write_and_read(count_words(learned), f"{folder}/counts")
    endings = np.zeros((2, ENDINGS), np.int64)
    for ending, n, distinct in counts.groupBy(F.pmod("word", F.lit(ENDINGS))).agg(F.sum("n"), F.count(F.lit(1))).collect():
        endings[:, ending] = n, distinct
    total, distinct = endings.sum(1).tolist()
    top = counts.orderBy(F.desc("n"), "word").limit(settings.frequent).toArrow()
    words, found = (top[x].to_numpy().copy() for x in ("word", "n"))
    lexicon = session.broadcast(Lexicon(words.view(np.uint64), found, endings, settings))
    parameters = session.broadcast(train_model(learned, lexicon, total, settings))
    tables: list[tuple] = []

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, rare array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(Model(lexicon.value, settings).load(parameters.value).normalised())
        far, near, log_sum = tables[0]
        end = int(lexicon.value.find(np.array([END]))[0][0])
        values, out = texts.to_pylist(), []
        for part in groups([len(x or "") for x in values]):
            hashes, sizes = tokens(values[part])
            entries, n = lexicon.value.find(hashes)
            two, one = contexts(entries, sizes, end)
            first = np.cumsum(sizes) - sizes
            logs, divided = np.log10(np.maximum(n, 0) + 1.0), np.log10(lexicon.value.divided)
            within = np.where(entries < ENDINGS, logs - divided[np.minimum(entries, ENDINGS - 1)], 0)
            model = (far[two, entries] + near[one, entries] - log_sum[two, one]) / np.log(10)
            sums = [np.add.reduceat(x, first) for x in ((n >= 0).astype(int), logs, model + within)]
            rare = [x[y < 0].view(np.int64) for x, y in zip(np.split(hashes, first[1:]), np.split(n, first[1:]))]
            out += zip(sizes, *sums, rare)
        kinds = [pa.int64()] * 2 + [pa.float64()] * 2 + [pa.list_(pa.int64())]
        names = ["n_tokens", "n_known", "base", "score", "rare"]
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip([*zip(*out)] or [()] * 5, kinds)], names)

    # Rows with equal ids and texts have one key, and their rare words are counted once.
    first = docs.withColumns({"_key": F.xxhash64("doc_id", "text"), "_x": scored("text")}).drop("text")
    first = write_and_read(first, f"{folder}/scored")
    rare = first.select("_key", F.col("_x.rare").alias("rare")).where(F.size("rare") > 0).dropDuplicates(["_key"]).select("_key", F.explode("rare").alias("word"))
    seen = rare.join(counts, "word").groupBy(F.col("_key").alias("_own")).agg(F.sum(F.log10(F.col("n") + 1)).alias("_logs"), F.count(F.lit(1)).alias("_seen"))
    logs = F.coalesce("_logs", F.lit(0.0))
    each = float(np.log10(total + distinct + 1))
    return (
        first.join(seen, F.col("_key") == F.col("_own"), "left")
        .withColumns(
            {
                "n_tokens": F.col("_x.n_tokens"),
                "n_known": F.col("_x.n_known") + F.coalesce("_seen", F.lit(0)),
                "train_tokens": F.lit(total).cast("long"),
                "base_score": F.col("_x.base") + logs - F.col("_x.n_tokens") * each,
                "score": F.col("_x.score") + logs,
            }
        )
        .drop("_key", "_own", "_x", "_logs", "_seen")
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents.

    ``held_out`` marks the seventh that was not learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, source_dir).select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
