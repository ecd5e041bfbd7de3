"""The corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reckon.llm import bpe, fingerprints, graph, language, language_model, lines, mixing, near_duplicates, quality, repeats, scratch, token_counts
from reckon.llm.text import documents, folded_words, runs, shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string, n string, copies string, node string"


def prose(seed: int, n: int) -> str:
    """Made-up words in lines."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ta", "mi", "ro", "sel", "un", "Ka", "é"]) for _ in range(r.randint(1, 4))) + r.choice(["", "", "", ".", ",\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, NULLs, repeated rows, empty and long texts."""
    base, passage = prose(0, 120), prose(1, 70)
    near = [" ".join("changed" if i == 7 * k else w for i, w in enumerate(base.split(" "))) for k in range(1, 6)]
    texts = [base, base.upper(), *near, passage + prose(2, 90), prose(3, 50) + passage, prose(4, 3000), "", None, "one two", "one two", "12 34 !!", "a" * 900]
    out = [(i, t, ["en", None, "de"][i % 3], f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]
    out += [out[3], (None, prose(5, 40), None, None, 3), (None, None, None, None, None)]
    return [(*x, "a", "b", None, "c", "d") for x in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize(
    "operator",
    [
        quality.judge_quality,
        lambda d: language.predict_language(d, language.learn_languages(d)),
        bpe.round_trip,
        mixing.mix_sources,
        lines.remove_boilerplate,
        near_duplicates.near_duplicate_groups,
        repeats.remove_repeats,
        lambda d: language_model.score_texts(d, F.lit(True)),
        fingerprints.fingerprint,
        lambda d: token_counts.count_tokens(d, F.array("text", "lang")),
        lambda d: fingerprints.compare_texts(d, "text", ["source", "lang"]),
    ],
)
def test_every_row_has_one_result_and_an_empty_table_none(docs, rows, operator):
    assert len(operator(docs).collect()) == len(rows)
    assert operator(docs.limit(0)).collect() == []


def test_tokens_equal_those_of_the_tokenizers_library(rows):
    path = bpe.vocabulary_file()
    own, other = bpe.Codec(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    texts = [x[1] or "" for x in rows] + ["a  b\n  c \t", "it's <|endoftext|> 日本語 🙂", "x" * 300, " ", "ab" * 40 + "  1é2"]
    for text, ids, want in zip(texts, own.encode(texts), other.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert own.decode(ids.tolist()) == text


def test_letters_beyond_latin_are_found_with_little_memory():
    tracemalloc.start()
    split = bpe._wide_split.__wrapped__()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert split("日本語 text") == ["日本語", " text"]
    assert peak < 16 << 20


def test_parts_add_up_to_the_tokens_of_the_whole(docs):
    whole = {(x.doc_id, x.text): len(x.token_ids) for x in bpe.encode_texts(docs).collect()}
    for rule in token_counts.RULES:
        for x in token_counts.count_tokens(docs, F.split("text", "(?<=a)"), rule).collect():
            assert sum(x.part_tokens) == pytest.approx(whole[x.doc_id, x.text])


def test_tokens_that_cross_a_boundary_go_where_the_rule_says(spark):
    texts = ["An example of unbelievable words\nin two lines", "日本語 🙂 text", "x" * 40, ""]
    made = [([text[:cut], None, text[cut : cut + 3], text[cut + 3 :]],) for text in texts for cut in (1, 5, 12)]
    docs = spark.createDataFrame(made, "parts array<string>").coalesce(1)
    codec, crossed = Tokenizer.from_file(bpe.vocabulary_file()), 0
    own = bpe.Codec(open(bpe.vocabulary_file(), encoding="utf-8").read())
    want = {rule: [] for rule in token_counts.RULES}
    for (parts,) in made:
        # The part of each byte, and the bytes of each token one after the other.
        owner = [i for i, x in enumerate(parts) for _ in (x or "").encode()]
        counts, at = {rule: [0.0] * len(parts) for rule in want}, 0
        for token in codec.encode("".join(x or "" for x in parts), add_special_tokens=False).ids:
            held = owner[at : at + len(own.tokens[token])]
            at += len(held)
            crossed += held[0] != held[-1]
            counts["first"][held[0]] += 1
            counts["last"][held[-1]] += 1
            for i in held:
                counts["share"][i] += 1 / len(held)
        for rule, x in counts.items():
            want[rule].append(x)
    assert crossed > 5 and want["first"] != want["last"]
    for rule, counts in want.items():
        found = [x.part_tokens for x in token_counts.count_tokens(docs, F.col("parts"), rule).collect()]
        assert [pytest.approx(x) for x in counts] == found


def test_near_duplicates_match_all_pairs(docs, rows):
    known = {x[0]: set(shingles(x[1]).tolist()) for x in rows if x[0] is not None}
    least = {i: i for i in known}
    for _ in known:
        for a, x in known.items():
            for b, y in known.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = min(least[a], least[b])
    found = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == {i: (len(known[i]), least[i]) for i in known}


def test_shingles_of_every_text_are_counted(spark):
    texts = [f"{prose(60, 30)} {prose(70 + i // 2, 30)} {prose(90 + i, 30)}" for i in range(12)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    signs, table = near_duplicates.read_shingles(docs, scratch.Scratch(spark, "counts"))
    counts = Counter(x for text in texts for x in shingles(text).tolist())
    cells = Counter()
    for x, n in counts.items():
        cells[x % len(table.value)] += n
    assert {*counts.values()} >= {1, 2, 12}
    assert {i: int(table.value[i]) for i in cells} == {i: int(math.log2(n)) for i, n in cells.items()}
    assert sorted((x.doc_id, x.n) for x in signs.collect()) == [(i, len(shingles(x))) for i, x in enumerate(texts)]


def test_long_batches_are_read_a_few_rows_at_a_time():
    batch = pa.record_batch([pa.array(np.arange(4000) // 2), pa.array([f"{i:05}" * 600 for i in range(4000)])], names=["key", "text"])
    tracemalloc.start()
    found = [(key, [x[:5] for (x,) in rows]) for (key,), rows in runs([batch], 1)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(i, [f"{2 * i:05}", f"{2 * i + 1:05}"]) for i in range(2000)]
    assert peak < 3 << 20


def test_sketches_rule_out_no_similar_pair_and_most_others():
    r = np.random.default_rng(5)
    sets = []
    for size in (1, 2, 5, 30, 500, 520, 20_000):
        base = r.integers(0, 1 << 63, size, dtype=np.uint64)
        for share in (0, 0.02, 0.1, 0.11, 0.12, 0.2, 0.5):
            new = r.integers(0, 1 << 63, int(share * size), dtype=np.uint64)
            sets.append(np.unique(np.concatenate([base[len(new) :], new])))
            sets.append(np.unique(np.concatenate([base, new])))
    texts = [(i, len(x), near_duplicates.parity_sketch(x)) for i, x in enumerate(sets)]
    found = {*near_duplicates.may_be_similar(texts, texts)}
    pairs = [(i, j) for i in range(len(sets)) for j in range(len(sets)) if i != j]
    similar = {(i, j) for i, j in pairs if near_duplicates.jaccard_reaches(sets[i], sets[j], 80)}
    assert similar <= found and len(found) < len(similar) + len(pairs) // 10
    assert not [*near_duplicates.may_be_similar([(0, *x[1:]) for x in texts], [(0, *x[1:]) for x in texts])]


def test_shingles_that_the_same_texts_hold_are_one_row(spark):
    made = [(200, key, 3, [*range(100), 1000 + key]) for key in (0, 0, 1, 2)] + [(30, 9, 3, [*range(6), 2000]), (30, 10, 3, [0, 1, 3000])]
    found = near_duplicates._with_partners(spark.createDataFrame(made, "n long, key long, need long, prefix array<long>")).collect()
    # 0 and 1 are held by all, 2 to 5 by all but text 10, which shares too few to be linked.
    assert Counter((x.key, x.shingles) for x in found) == Counter([(key, n) for key in (0, 1, 2) for n in (2, 4, 94)] + [(9, 2), (9, 4)])
    assert len({x.holders for x in found}) == 3


def test_shared_values_are_counted_range_by_range(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_AT_ONCE", 50)
    r = np.random.default_rng(8)
    every = r.integers(0, 1 << 64, 400, dtype=np.uint64)
    sets = [np.unique(r.choice(every, size)) for size in (1, 30, 200, 300)]
    found = near_duplicates._common(sets)
    for i, j in ((i, j) for i in range(4) for j in range(i)):
        assert found[i, j] == found[j, i] == len(np.intersect1d(sets[i], sets[j]))


def test_scratch_drops_only_its_own_tables(spark):
    made = scratch.Scratch(spark, "tables")
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None)
    first = made.write(spark.range(9).groupBy("id").count(), "first")
    second = made.write(first.select("count").distinct(), "second")
    made.drop("first")
    assert second.count() == 1 and spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled", None) == before
    with pytest.raises(KeyError):
        made.drop("first")


@pytest.mark.parametrize("few", [0, 1 << 40])
def test_groups_match_all_pairs_with_and_without_meeting_first(spark, monkeypatch, few):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "MEETING", 5)
    monkeypatch.setattr(near_duplicates, "FEW_PAIRS", few)
    r = random.Random(4)
    texts = []
    for family in range(3):
        base = prose(40 + family, 150).split(" ")
        texts += [" ".join(f"other{r.random()}" if r.random() < 0.018 else w for w in base) for _ in range(25)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sets, least = [set(shingles(x).tolist()) for x in texts], [*range(len(texts))]
    for _ in texts:
        for i, x in enumerate(sets):
            least[i] = min([least[i], *(least[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y))])
    assert 3 < len({*least}) < 70
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(least))


@pytest.mark.parametrize("together", [1 << 20, 40])
def test_components_of_chains_stars_and_pairs(spark, monkeypatch, together):
    monkeypatch.setattr(graph, "TOGETHER", together)
    r = random.Random(together)
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(600, 1000)] + [(2000 + 2 * i, 2001 + 2 * i) for i in range(30)] + [(5, 5)]
    links = [x[:: r.choice([1, -1])] for x in r.sample(links, len(links))]
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(1, 61)} | {i: 600 for i in range(601, 1001)} | {2001 + 2 * i: 2000 + 2 * i for i in range(30)}
    assert {x.node: x.root for x in found} == want and len(found) == len(want)


def test_rows_with_one_id_or_none_are_compared_by_their_own_texts(spark):
    def changed(text, place):
        return " ".join("changed" if i == place else w for i, w in enumerate(text.split(" ")))

    a, b, c = prose(30, 120), prose(31, 120), prose(32, 120)
    made = [(1, a), (2, b), (7, changed(a, 60)), (7, changed(b, 60)), (7, prose(33, 120)), (None, c), (None, changed(c, 1)), (9, changed(changed(c, 1), 118))]
    docs = spark.createDataFrame([*made, (3, changed(c, 60))], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((x.doc_id, x.component_id) for x in found) == Counter([(1, 1), (2, 2), (7, 1), (7, 2), (7, 7), (None, 3), (None, 3), (9, 3), (3, 3)])
    kept = {(x.doc_id, x.text) for x in near_duplicates.keep_one(docs).collect()}
    assert kept == {made[0], made[1], made[4], made[5], made[6], (3, changed(c, 60))}


def assert_repeats_match(docs, rows):
    data = [(x[1] or "").encode() for x in rows]
    n = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = Counter()
    for row, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if n[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[row[0], bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum())] += 1
    assert Counter((x.doc_id, bytes(x.kept), x.n_removed) for x in repeats.remove_repeats(docs).collect()) == want


def test_repeats_match_a_count_of_all_strings(docs, rows):
    assert_repeats_match(docs, rows)


def test_a_passage_of_very_many_documents_is_dealt_to_many_tasks(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "_MEETING", 20)
    shared = prose(20, 70)
    made = [(i, prose(100 + i % 290, 25) + shared[i % 3 :] + prose(500 + i, 25)) for i in range(300)]
    many = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    largest = repeats.pieces(many.withColumnRenamed("doc_id", "key")).groupBy("anchor").count().agg(F.max("count")).first()[0]
    assert largest <= 20
    assert_repeats_match(many, made)
    monkeypatch.setattr(repeats, "_MEETING", 0)
    assert_repeats_match(docs, rows)


def test_anchors_taken_for_common_ones_by_mistake_change_no_result(spark, docs, rows, monkeypatch):
    # 20,000 other anchors fill nearly half of each filter.
    others = spark.range(20_000).select(F.xxhash64("id").alias("anchor"))
    filters = repeats._common_anchors
    monkeypatch.setattr(repeats, "_FILTER_BITS", 1 << 15)
    monkeypatch.setattr(repeats, "_common_anchors", lambda own: filters(own.select("anchor").unionByName(others)))
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 2000, dtype=np.uint64)
    own = spark.createDataFrame([(x,) for x in hashes[:200].view(np.int64).tolist()], "anchor long")
    found = repeats._is_common(repeats._common_anchors(own), hashes)
    assert found[:200].all() and 100 < found[200:].sum() < 900
    assert_repeats_match(docs, rows)


def test_repeats_of_a_suffix_array():
    # suffixes of two texts: the longer repeat comes first; one with equal left bytes isn't maximal
    assert [*repeats.maximal_repeats([0, 5, 3, 0, 4], [1, 2, 1, 7, 7], 3)] == [(5, 0, 1), (3, 0, 2)]


def test_long_periodic_runs_are_removed_in_little_memory(spark):
    run, odd = "-" * 300_000, prose(6, 20)
    texts = [odd + run, "ab, " * 30_000 + odd, odd]
    tracemalloc.start()
    found = [*repeats.repeated_spans([run.encode(), b"0" * 200])]
    assert tracemalloc.get_traced_memory()[1] < 1 << 29
    tracemalloc.stop()
    assert (min(x[1] for x in found), max(x[2] for x in found)) == (0, len(run))
    kept = repeats.remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {x.doc_id: bytes(x.kept).decode() for x in kept} == dict(enumerate([odd, odd, odd]))


def test_suffixes_sorted_by_place_give_the_same_repeats(monkeypatch):
    texts = [x.encode() for x in (prose(1, 70) + prose(2, 60), prose(3, 50) + prose(1, 70), "a" * 900, "b" + "a" * 400, "xyz" * 200)]
    copied = {*repeats.repeated_spans(texts, 40)}
    monkeypatch.setattr(repeats, "_COPIED", 0)
    covered = [{(i, x) for i, start, stop in found for x in range(start, stop)} for found in (copied, repeats.repeated_spans(texts, 40))]
    assert covered[0] == covered[1] and covered[0]


def test_mix_keeps_to_the_targets_and_reruns_agree(spark):
    made = [(i, "w " * (1 + i * 37 % 90), f"s{i % 3}") for i in range(1500)]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    for source in ("s0", "s1", "s2"):
        own = [x for x in mixed if x.source == source]
        assert sum(x.size * x.copies for x in own) == pytest.approx(own[0].target, abs=90)
    assert sum({x.source: x.target for x in mixed}.values()) == pytest.approx(sum(x.size for x in mixed))
    assert all(x.copies <= 3 for x in mixed)
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {x.doc_id: x.copies for x in again} == {x.doc_id: x.copies for x in mixed}


def test_small_documents_settle_what_is_left_of_a_source(spark):
    # Each source has one document with a third of its words, and many of unlike sizes.
    made = [(i, "w " * (4000 if i < 6 else 3 + i * i % 170), f"s{i % 6}") for i in range(600)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    for source in {x.source for x in mixed}:
        own = [x for x in mixed if x.source == source]
        assert abs(sum(x.size * x.copies for x in own) - own[0].target) <= 0.01 * own[0].target


def test_stages_keep_a_corpus_own_columns(spark):
    # Rows that share an id, and columns named like working values of the operators.
    names = ["quality", "n_lines", "n_removed", "size", "source_size", "target", "copies", "root", "key"]
    made = [(i // 2, f"shared notice\n{prose(60 + i, 60)}", f"s{i}", *(f"{x}{i}" for x in names)) for i in range(12)]
    docs = spark.createDataFrame([*made, (3, None, None, *names), (4, "", "s1", *names)], ["doc_id", "text", "source", *names])
    own = {f"s{i}": x[3:] for i, x in enumerate(made)}
    for stage in (quality.keep_good, lines.drop_boilerplate, near_duplicates.keep_one, mixing.take_copies):
        docs = stage(docs)
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "source", *names]
        assert found and all(tuple(x[n] for n in names) == own[x.source] for x in found if x.source in own and x.text)
        docs = spark.createDataFrame(found, docs.schema)
        if stage is lines.drop_boilerplate:
            assert Counter("shared notice" in x.text for x in found) == {False: 11, True: 1}
            assert all(len(x.text.split()) >= 50 for x in found)


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), (None, 90)], "source string, source_size long")
    assert {x.source: round(x.target, 6) for x in mixing.source_targets(sizes).collect()} == {"a": 400, "b": 30, None: 270}


def test_lines_of_many_sites_stay_once(spark):
    made = [(i, f"own {i}\nlegal notice\n near one", f"site{i % 8}") for i in range(40)] + [(40, "six\nown", None)]
    made += [(50 + i, "six\n\nmore", f"site{i}") for i in range(6)]
    found = {x.doc_id: x.text for x in lines.remove_boilerplate(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert found[0] == made[0][1]
    assert all(found[i] == f"own {i}" for i in range(1, 40))
    assert found[40] == "six\nown" and found[51] == "six\n\nmore"  # on seven sites only


def test_languages_of_held_out_texts(spark, data_dir):
    found = language.identified_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    labels = documents(spark, f"{data_dir}/sf0.01").where("lang is not null").select("doc_id", "lang")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_a_language_doesnt_depend_on_the_neighbours(spark):
    # Short made-up texts in Latin, Greek and Cyrillic letters between texts without letters.
    texts = ["the cat", None, "abc", "12 !", "", "x", "αβγ δε", "\n", "где это", None]
    made = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    profiles = {x: language.bundle([x], [0], 1)[0] for x in ("the cat", "αβγ δε", "где это")}
    profiles = {x: v / np.linalg.norm(v) for x, v in profiles.items()}
    found = {x.doc_id: (x.lang_pred, x.score) for x in language.predict_language(made, profiles).collect()}
    assert {i for i, x in found.items() if x == ("und", 0.0)} == {1, 3, 4, 7, 9}
    assert all(found[i] == (texts[i], pytest.approx(1, abs=1e-5)) for i in (0, 6, 8))
    alone = {i: language.predict_language(made.where(F.col("doc_id") == i), profiles).first() for i in (2, 5)}
    assert all(found[i] == (x.lang_pred, pytest.approx(x.score)) for i, x in alone.items())


def test_letter_sequences_add_up_as_defined():
    text = "The é2 cat"
    lowered = [ord(c) if c.isalpha() else 0 for c in f" {text.lower()} "]
    vector = {c: language.letter_vectors(np.array([c]))[0].astype(int) for c in {*lowered}}
    want = sum(np.roll(vector[a], 2) * np.roll(vector[b], 1) * vector[c] for a, b, c in zip(lowered, lowered[1:], lowered[2:]) if a or b or c)
    assert (language.bundle(["other", text], [0, 1], 2)[1] == want).all()


def test_quality_counts():
    phrase = "a b c d e f g h"
    found = quality.measure(f"{phrase} # x\n{phrase}\n \n{phrase}", quality.Rules(), lambda x: x)
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (26, 26, 1, 1, 24)
    assert found["base_failed"] and not found["kept"]


def test_incompressible_texts_are_rejected():
    # Made-up noise: random letters and digits in words, alone or within prose.
    r, compress = random.Random(9), zstandard.ZstdCompressor(level=3).compress
    noise = " ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(30)) for _ in range(600))
    for text in (noise[:1500], noise, prose(70, 600) + noise):
        found = quality.measure(text, quality.Rules(), compress)
        assert not found["base_failed"] and not found["kept"]


def test_repeated_words_match_a_count_of_all_windows():
    r = random.Random(10)
    for n in (0, 2, 3, 40, 200):
        found = [r.choice([b"a", b"b", b"c"]) for _ in range(n)]
        for width in (3, 5):
            windows = [tuple(found[i : i + width]) for i in range(n - width + 1)]
            times = Counter(windows)
            held = {j for i, x in enumerate(windows) if times[x] > 1 for j in range(i, i + width)}
            assert quality.repeated_words(found, width) == len(held)


def test_long_clean_texts_are_kept():
    # Made-up prose whose ratios are those of legal texts and of books of several MB.
    r = random.Random(8)
    endings = ["", "", "s", "ed", "ing", "er", "ly"]
    stems = ["".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 3))) for _ in range(900)]
    common = [1 / (i + 2) for i in range(len(stems))]
    text = " ".join(x + r.choice(endings) for x in r.choices(stems, common, k=700_000))
    compress = zstandard.ZstdCompressor(level=3).compress
    for size in (16_000, 35_000, 512_000, len(text)):
        found = quality.measure(text[:size], quality.Rules(), compress)
        assert 0.3 < found["ratio"] < 0.42 and found["kept"]
    assert not quality.measure("\n".join(f"Item {i} is in stock, order it now" for i in range(900)), quality.Rules(), compress)["kept"]


def test_fingerprints_of_parts_give_that_of_the_whole(spark):
    one, two = prose(1, 900), prose(1, 700) + " " + prose(2, 200)
    a, b = set(shingles(one).tolist()), set(shingles(two).tolist())
    x, y = fingerprints.sketch(one), fingerprints.sketch(two)
    assert fingerprints.resemblance(x, y) == pytest.approx(len(a & b) / len(a | b), abs=0.1)
    assert fingerprints.containment(x, y) == pytest.approx(len(a & b) / len(a), abs=0.15)
    assert fingerprints.distinct_shingles(x) == pytest.approx(len(a), rel=0.2)
    parts = spark.createDataFrame([("k", x), ("k", y), (None, x), ("k", None)], "part string, fingerprint binary")
    both = fingerprints.pack(np.array(sorted(a | b)[: fingerprints.K], np.uint64))
    assert {r.part: bytes(r.fingerprint) for r in fingerprints.merge_fingerprints(parts, "part").collect()} == {"k": both, None: x}


def test_texts_are_compared_by_their_shingles(docs, rows):
    # Every other column of the table is compared too; all but the text are short.
    found = fingerprints.compare_texts(docs.withColumn("upper", F.upper("text")), "text", ["upper", "source"]).collect()
    assert len(found) == len(rows)
    for x in found:
        own, source = ({*shingles(value).tolist()} for value in (x.text, x.source))
        each = x.compared
        assert each.fingerprint == fingerprints.sketch(x.text)
        assert [*each.others] == [fingerprints.sketch((x.text or "").upper()), fingerprints.sketch(x.source)]
        if len(own) < fingerprints.K:
            assert each.n_shingles == len(own)
            assert each.resemblances[1] == (len(own & source) / len(own | source) if own | source else 1)


def test_model_probabilities_add_up_and_counts_are_exact(docs, rows):
    scored = language_model.score_texts(docs.select("doc_id", "text"), F.lit(True), language_model.Settings(frequent=20, vocabulary=9)).collect()
    texts = [[*folded_words(x[1]), None] for x in rows]
    n = Counter(w for x in texts for w in x)
    each = sum(n.values()) + len(n) + 1
    want = sorted(round(sum(math.log10((n[w] + 1) / each) for w in x), 6) for x in texts)
    assert sorted(round(x.base_score, 6) for x in scored) == want
    endings = np.zeros((2, language_model.ENDINGS), np.int64)
    endings[:, :5] = [9, 4, 3, 2, 1], [1] * 5
    lexicon = language_model.Lexicon(np.arange(5, dtype=np.uint64), np.array([9, 4, 3, 2, 1]), endings, language_model.Settings(vocabulary=2))
    far, near, log_sum = language_model.Model(lexicon, language_model.Settings()).normalised()
    assert np.exp(far[2] + near[3] - log_sum[2, 3]).sum() == pytest.approx(1, abs=1e-5)
    # Two words are classes of their own; the others' classes also leave room for an unknown word.
    assert lexicon.divided[:6].tolist() == [1, 1, 5, 4, 3, 1]


def test_a_training_step_follows_the_gradient():
    r = np.random.default_rng(2)
    endings = np.zeros((2, language_model.ENDINGS), np.int64)
    endings[:, :6] = [[5], [1]]
    settings = language_model.Settings(vocabulary=6, dimensions=3, noise=4)
    lexicon = language_model.Lexicon(np.arange(6, dtype=np.uint64), np.full(6, 5), endings, settings)
    model = language_model.Model(lexicon, settings)
    first = language_model.ENDINGS
    two, one, words, noise = (r.integers(first, first + 6, n) for n in (8, 8, 8, 4))
    log_noise = np.log(settings.noise * lexicon.share)

    def likelihood():
        predicted = model.context[two] * model.place[0] + model.context[one] * model.place[1]
        real = (predicted * model.word[words]).sum(1) + model.bias[words, 0] - log_noise[words]
        drawn = predicted @ model.word[noise].T + model.bias[noise, 0] - log_noise[noise]
        return -np.logaddexp(0, -real.astype(float)).sum() - np.logaddexp(0, drawn.astype(float)).sum()

    slopes = []
    for part in model.parts()[:4]:
        slope = np.zeros_like(part)
        for i in np.ndindex(part.shape):
            if part.shape[0] > 2 and i[0] < first:
                continue
            kept = part[i]
            part[i] = kept + 0.01
            up = likelihood()
            part[i] = kept - 0.01
            slope[i], part[i] = (up - likelihood()) / 0.02, kept
        slopes.append(slope)
    before = [x.copy() for x in model.parts()[:4]]
    model.train(two, one, words, noise, log_noise.astype(np.float32), 0.01)
    for slope, old, new in zip(slopes, before, model.parts()):
        clear = np.abs(slope) > 0.3 * np.abs(slope).max()
        assert clear.any() and (np.sign(new - old)[clear] == np.sign(slope)[clear]).all()


def test_the_model_learns_alike_from_few_and_many_partitions(spark):
    # Made-up texts in which most words follow from the word before.
    r = random.Random(12)
    names = ["".join(r.choice("aeioukstrn") for _ in range(5)) for _ in range(60)]
    after = {x: r.sample(names, 3) for x in names}
    texts = []
    for _ in range(1500):
        text = [r.choice(names)]
        while len(text) < 40:
            text.append(r.choice(after[text[-1]]) if r.random() < 0.9 else f"rare{r.randint(0, 5000)}")
            after.setdefault(text[-1], names)
        texts.append(" ".join(text))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    gains = []
    for n in (1, 40):
        scored = language_model.score_texts(docs.repartition(n), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0")
        gains.append(scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0])
    assert min(gains) > 0.2 and max(gains) < 1.2 * min(gains)
