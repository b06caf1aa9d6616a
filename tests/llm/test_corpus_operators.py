"""Corpus operators against plain Python versions, on rows made up for the tests."""

import collections
import hashlib
import io
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (exact_copies, graph, hashing, mixing, near_duplicates, piece_lattice, quality, queries,
                         repeated_passages, sharding, token_counts, top_k_search, warc)

DOCS = "doc_id long, text string, source string, id string, group string, token string, size string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, fold=False):
    text = text or ""
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if fold else text)


def make_docs(spark, texts, sources=None):
    """Texts with identifiers from 1 and further columns whose names clash."""
    rows = [(i + 1, t, (sources or ["a"])[i % len(sources or "a")], None, "x", None, "9") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, shared passages, odd blanks and empty rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passage = prose(45)
    out = [None, "", " \t\n", "one", "one two three", "One two THREE", "a " * 90, "a b " * 70, "long " + "x" * 300_000]
    for i in range(150):
        base = prose(rng.randint(3, 160))
        if i % 4 == 0:
            base[len(base) // 2:len(base) // 2] = passage[rng.randint(0, 9):rng.randint(25, 45)]
        out.append(" ".join(base))
        for _ in range(i % 3):
            near = list(base)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            out.append(rng.choice([" ", "\n", "  "]).join(near))
    return out + out[20:40]


# --- exact copies -----------------------------------------------------------------------------

@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies(spark, texts, keep):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i + 1)
    got = exact_copies.group_copies(make_docs(spark, texts), keep=keep).collect()
    assert len(got) == len(texts)
    for r in got:
        members = groups[texts[r.doc_id - 1] or ""]
        best = (min if keep == "smallest" else max)(members)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(members), r.doc_id == best)
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id - 1] or "").encode()).hexdigest()


def test_exact_copies_normalised_large_group_and_empty(spark):
    docs = make_docs(spark, ["Same"] * 700 + ["SAME", "other"])
    kept = exact_copies.drop_copies(docs, normalised=F.lower("text"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 702] and kept.columns == docs.columns
    assert exact_copies.group_copies(docs.limit(0)).count() == 0


# --- near duplicates --------------------------------------------------------------------------

def components(texts, n, percent):
    sets = []
    for t in texts:
        w = words(t, fold=True)
        sets.append({tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return {i + 1: (len(sets[i]), label[i] + 1) for i in range(len(texts))}


@pytest.mark.parametrize("n,percent,tile", [(4, 85, 512), (5, 80, 3), (2, 60, 5)])
def test_near_duplicates(spark, texts, monkeypatch, n, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)  # small tiles cut clusters into many blocks
    monkeypatch.setattr(near_duplicates, "PRODUCT_COLUMNS", 64)
    got = near_duplicates.near_duplicate_groups(make_docs(spark, texts), n=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts, n, percent)


def random_sets(rng, size, removed, added):
    """A sorted set of hashes, and the same with some replaced."""
    a = np.unique(rng.integers(0, 2**64 - 1, size, dtype=np.uint64))
    b = np.concatenate([rng.permutation(a)[removed:], rng.integers(0, 2**64 - 1, added, dtype=np.uint64)])
    return a, np.unique(b)


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_meet(percent):
    rng, linked = np.random.default_rng(percent), 0
    for _ in range(1500):
        size = int(np.exp(rng.uniform(0.7, 6.5)))
        removed, added = rng.integers(0, size * (100 - percent) // percent + 2, 2)
        a, b = random_sets(rng, size, min(removed, size - 1), added)
        overlap = len(np.intersect1d(a, b))
        if 100 * overlap >= percent * (len(a) + len(b) - overlap) and not np.array_equal(a, b):
            linked += 1
            assert set(near_duplicates.meeting_keys(a, percent)) & set(near_duplicates.meeting_keys(b, percent))
    assert linked > 200


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_with_few_common_ngrams_do_not_meet(percent):
    rng, met = np.random.default_rng(percent), 0
    for _ in range(200):
        a, b = random_sets(rng, 400, 350, 350)
        met += bool(set(near_duplicates.meeting_keys(a, percent)) & set(near_duplicates.meeting_keys(b, percent)))
    assert met < 20


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_share_as_many_keys_as_needed(percent):
    rng, linked = np.random.default_rng(percent), 0
    for _ in range(1500):
        size = int(np.exp(rng.uniform(0.7, 6.5)))
        removed, added = rng.integers(0, size * (100 - percent) // percent + 2, 2)
        a, b = random_sets(rng, size, min(removed, size - 1), added)
        overlap = len(np.intersect1d(a, b))
        if 100 * overlap >= percent * (len(a) + len(b) - overlap) and not np.array_equal(a, b):
            linked += 1
            left = []
            for own, other in ((a, b), (b, a)):
                held = np.concatenate([np.zeros(0, np.uint64), *(keys for keys, _, _ in near_duplicates.key_lists(other, percent))])
                left.append({k for keys, needed, first in near_duplicates.key_lists(own, percent)
                             if np.isin(keys, held).sum() >= needed for k in keys[:first].tolist() if k in held})
            assert left[0] & left[1]
    assert linked > 200


def test_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    rng, compared = random.Random(3), []
    passages = [[f"p{i}x{k}" for k in range(60)] for i in range(4)]
    texts = [" ".join([f"w{i}x{k}" for k in range(rng.randint(150, 170))] + rng.choice(passages)) for i in range(300)]
    texts.append(texts[0] + " more")
    cut = near_duplicates._tiles
    monkeypatch.setattr(near_duplicates, "_tiles", lambda members, percent: compared.append(members.count()) or cut(members, percent))
    docs = make_docs(spark, texts)
    kept = near_duplicates.drop_near_duplicates(docs, n=5, percent=80)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(1, 301))
    assert compared == [2]


@pytest.mark.parametrize("limit", [0, 500_000])
def test_near_copies_are_dropped_whether_few_or_many(spark, texts, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "SMALL_ROWS", limit)
    docs = make_docs(spark, sorted({t for t in texts if words(t)}))
    groups = components([r.text for r in docs.orderBy("doc_id").collect()], 5, 80)
    kept = near_duplicates.drop_near_duplicates(docs, n=5, percent=80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({first for _, first in groups.values()})


def test_near_duplicates_of_repeated_rows(spark):
    rows = []
    for i in range(0, 400, 2):
        base = [f"w{i}x{k}" for k in range(60)]
        rows += [(i, " ".join(base))] * 4 + [(i + 1, " ".join(base[:-1] + ["other"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) and all(r.component_id == r.doc_id // 2 * 2 for r in got)


def test_near_duplicates_of_empty_tables(spark):
    docs = make_docs(spark, [None, "x"])
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).count() == 2


def test_connected_components(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, b) for b in range(101, 160)] + [(300, 300)]
    pairs += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(90)]
    label = {n: n for p in pairs for n in p}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    got = graph.connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == label


# --- repeated passages ------------------------------------------------------------------------

@pytest.mark.parametrize("length", [20, 5])
def test_repeated_passages(spark, texts, length):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        w = words(t)
        keep = [True] * len(w)
        for s in range(len(w) - length + 1):
            run = tuple(w[s:s + length])
            if run in seen:
                keep[s:s + length] = [False] * length
            seen.add(run)
        expected[i + 1] = (" ".join(x for x, k in zip(w, keep) if k), len(w), keep.count(False))
    got = repeated_passages.remove_repeated_passages(make_docs(spark, texts), length=length).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(make_docs(spark, ["x"]).limit(0)).count() == 0


def test_different_words_with_equal_hashes_stay(spark):
    """Two long words whose polynomial hashes collide, as the Thue-Morse sequence and its inverse do."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[bit ^ turn] for bit in bits) for turn in (0, 1))
    hashes = hashing.word_hashes(*hashing.text_bytes(pa.array([one, other])))[0]
    assert hashes[0] == hashes[1] and one != other
    shared, tail = [f"s{i}" for i in range(9)], [f"t{i}" for i in range(6)]
    docs = make_docs(spark, [" ".join([*shared, one, *tail]), " ".join([*shared, other, *tail])])
    got = {r.doc_id: r.text.split() for r in repeated_passages.remove_repeated_passages(docs, length=5).collect()}
    assert got == {1: [*shared, one, *tail], 2: [other]}


def test_repeated_passages_of_rows_without_own_identifier(spark):
    """Rows that share an identifier count as different documents, and those without one come last."""
    text = lambda letter: " ".join(f"{letter}{i}" for i in range(8))
    rows = [(None, text("a")), (None, text("b")), (2**60 + 1, text("a")), (3, text("c")), (3, text("d")), (3, text("d")), (3, None)]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), length=5).collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter([
        (None, ""), (None, text("b")), (2**60 + 1, text("a")), (3, text("c")), (3, text("d")), (3, ""), (3, "")])


# --- top-k search -----------------------------------------------------------------------------

def test_top_k_search(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(top_k_search, "CANDIDATE_BLOCK", 30)
    rng = random.Random(1)
    vectors = [[rng.choice([0.0, 0.0, rng.uniform(-1, 1), 0.5]) for _ in range(rng.choice([6, 6, 6, 3, 0]))]
               for _ in range(200)]
    vectors[10:14] = [None, [None, 1.0], [math.nan], [math.inf, 0.0]]
    vectors[30:60] = [vectors[0]] * 30  # ties
    docs = spark.createDataFrame([(i, v, "z", 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, id string, score int")
    scaled = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in enumerate(vectors)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in scaled if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])}
    got = top_k_search.search(docs, F.col("vec_id") % 10 == 0, 5)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert top_k_search.search(docs.limit(0), F.lit(True), 5).count() == 0
    few = top_k_search.search(docs.where("vec_id < 3"), F.lit(True), 5)
    assert few.count() == 6  # each query gets all others


# --- shards -----------------------------------------------------------------------------------

def test_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 3), (3, 2), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
        order = sharding.curve_index(grid, bits)
        assert sorted(order) == list(range(len(grid)))
        steps = np.abs(np.diff(grid[np.argsort(order)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_shards(spark, texts, tmp_path):
    """Also with columns named like the result's, names that differ late, and copies in several sources."""
    docs = make_docs(spark, texts, ["common_news", "common_books", None]).withColumns({
        "shard": F.lit("mine"), "slot": F.lit(1.5)})
    dimensions = {"source": F.col("source"), "size": F.length("text")}
    placed = sharding.hilbert_shards(docs, "doc_id", dimensions, 7, copies_by=F.sha2(F.coalesce("text", F.lit("")), 256))
    folder = str(tmp_path / "shards")
    sharding.write_shards(placed, folder)
    rows = sorted(spark.read.parquet(folder).collect(), key=lambda r: (r.shard, r.slot))
    assert sorted(r.doc_id for r in rows) == list(range(1, len(texts) + 1))
    assert all(r.text == texts[r.doc_id - 1] for r in rows)
    sizes = collections.Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert [(r.shard, r.slot) for r in rows] == [(s, i) for s in range(7) for i in range(sizes[s])]
    runs = [text for text, _ in itertools.groupby(r.text or "" for r in rows)]
    assert len(runs) == len(set(runs)) < len(texts)
    assert sharding.hilbert_shards(docs.limit(0), "doc_id", dimensions, 7).count() == 0


def test_document_shards(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.curve_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in documents.items()}
    sizes = collections.Counter(r.shard for r in rows)
    assert len(rows) == len(documents) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s in range(24) for i in range(sizes[s])}


def test_shards_cover_narrow_ranges_of_texts(spark):
    """Names with a long common start are still told apart."""
    docs = make_docs(spark, ["x"] * 640, [f"common_start_{i:02}" for i in range(64)])
    placed = sharding.hilbert_shards(docs, "doc_id", {"source": F.col("source")}, 8)
    assert placed.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.max("n")).first()[0] <= 10


def test_shards_of_rows_without_identifier(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (5, None), (5, "b")], "doc_id long, text string")
    placed = sharding.hilbert_shards(docs, "doc_id", {"size": F.length("text")}, 3).collect()
    assert collections.Counter((r.doc_id, r.text) for r in placed) == {(None, "a"): 2, (5, None): 1, (5, "b"): 1}


# --- mixing -----------------------------------------------------------------------------------

def test_mix_respects_the_repetition_limit(spark):
    sizes = {"web": 900, "book": 90, None: 10}
    docs = make_docs(spark, ["w x y"] * 1000, [s for s, n in sizes.items() for _ in range(n)])
    mix = mixing.mix_sources(docs, budget=1.0, max_repeats=3.0).toPandas()
    used = mix.groupby(mix["source"].fillna("none")).size()
    assert mix.groupby("doc_id").size().max() <= 3
    assert used["none"] == pytest.approx(30, abs=1)  # the smallest source meets the limit
    for source, rows in used.items():
        weight = mix[mix["source"].fillna("none") == source]["weight"].iloc[0]
        assert rows == pytest.approx(1000 * weight, abs=1)
    halves = mix[mix["source"] == "web"]["mix_block"]
    assert (halves < 50).mean() == pytest.approx(0.5, abs=0.05)


def test_mix_meets_a_target_entropy(spark):
    docs = make_docs(spark, ["w"] * 300, ["a"] * 200 + ["b"] * 70 + ["c"] * 30)
    weights = mixing.mix_sources(docs, max_repeats=50, target_entropy=0.9).select("source", "weight").distinct()
    assert -sum(r.weight * math.log(r.weight) for r in weights.collect()) == pytest.approx(0.9, abs=1e-4)


def test_mix_of_odd_tables(spark, texts):
    docs = make_docs(spark, texts, ["a", "b"])
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    once = mixing.mix_sources(docs, budget=5.0, max_repeats=1.0)
    assert once.count() == once.select("doc_id").distinct().count() == len(texts)


def test_pipeline_mix_uses_every_document_and_repeats_small_sources(spark):
    sizes = {"web": 600, "news": 300, "book": 60, None: 6}
    docs = make_docs(spark, ["w x y"] * 966, [s for s, n in sizes.items() for _ in range(n)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").toPandas()
    assert not mixed.duplicated(["doc_id", "epoch"]).any() and mixed["doc_id"].nunique() == 966
    passes = mixed.groupby(mixed["source"].fillna("none")).size() / pd.Series({s or "none": n for s, n in sizes.items()})
    assert passes["web"] == 1 and passes["none"] == 4
    assert 1 < passes["news"] < passes["book"] < 4


def test_pipeline_stages_without_identifiers(spark):
    prose = [" ".join(f"{w}{chr(97 + i)}" for w in random.Random(i).choices(["stone", "river", "the", "walk", "of"], k=90))
             for i in range(26)]
    near = [t + " end" for t in prose[:10]]
    # The text of symbols is made up to be rejected.
    rows = [(None, t, "a") for t in prose + prose[:20] + near]
    rows += [(7, prose[0], "a"), (8, prose[1], "b"), (8, "$ # @ ! " * 30, "b"), (None, "$ # @ ! " * 40, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    good = [r.text for r in corpus_pipeline.keep_good_text(spark, docs, "").collect()]
    assert sorted(good) == sorted(t for _, t, _ in rows if "$" not in t)
    single = corpus_pipeline.drop_exact_copies(spark, docs, "").localCheckpoint()
    found = {r.text: r.doc_id for r in single.collect()}
    assert single.count() == len(found) == len({t for _, t, _ in rows})
    assert (found[prose[0]], found[prose[1]], found[prose[2]]) == (7, 8, None)
    apart = corpus_pipeline.drop_near_copies(spark, single, "").localCheckpoint()
    left = {r.text for r in apart.collect()}
    assert prose[0] in left and prose[1] in left and all((p in left) != (n in left) for p, n in zip(prose, near))
    mixed = corpus_pipeline.mix_sources(spark, apart, "")
    assert mixed.where("epoch = 0").count() == apart.count() == len(left)


# --- WARC -------------------------------------------------------------------------------------

def test_archives_round_trip(spark, tmp_path):
    large = "é" * 600
    pages = [(1, "http://a/ b\r\n", large), (2, None, large), (3, "u", "small"), (4, "u", "small"),
             (5, "u", None), (6, "u", "x\r\n\r\ny" * 50_000), (7, "u", large), (8, "u", "\r\n\r\n")]
    table = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    archives = warc.write_archives(warc.plan_records(table), str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_archives(archives, str(tmp_path / "warc")).collect()}
    assert len(got) == len(pages)
    for page_id, url, html in pages:
        data, row = (html or "").encode(), got[page_id]
        refers_to = 7 if page_id in (1, 2) else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload is None if refers_to else bytes(row.payload) == data
    assert got[1].url == "http://a/%20b%0D%0A" and got[2].url is None
    empty = warc.write_archives(warc.plan_records(table.limit(0)), str(tmp_path / "none"))
    assert warc.read_archives(empty, str(tmp_path / "none")).count() == 0


def test_archives_with_large_repeated_and_missing_identifiers(spark, tmp_path):
    big, text = 2**60 + 1, "x" * 2000
    pages = [(big, "u", text), (big - 2, "u", text), (None, "u", text), (None, "u", None), (5, "u", text), (5, "u", "y" * 2000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    archives = warc.write_archives(warc.plan_records(table), str(tmp_path / "warc"))
    got = [(r.page_id, r.payload_bytes, r.refers_to) for r in warc.read_archives(archives, str(tmp_path / "warc")).collect()]
    assert sorted(got, key=str) == sorted([(big, 2000, None), (big - 2, 2000, big), (None, 2000, None), (None, 0, None),
                                           (5, 2000, big), (5, 2000, None)], key=str)


def test_damaged_archives_are_refused():
    record = warc.to_record(1, "u", b"payload" * 100, None, "2024-01-01T00:00:00Z")
    assert len(list(warc.read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record + record[:-9])))


# --- tokens -----------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def model():
    return queries.tokenizer_file()


def odd_text(rng):
    parts = ["a", "the", " ", "  ", "\n", "é", "▁", "<s>", "<unk>", "<0x0A>", "ﬁ", "日本", "🙂", "　", "ing"]
    return "".join(rng.choices(parts, k=rng.randint(0, 12)))


def test_token_counts_and_cache(spark, texts, model, tmp_path):
    rng = random.Random(2)
    texts = texts + [odd_text(rng) for _ in range(800)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs, cache = make_docs(spark, texts), str(tmp_path / "cache")
    for part in (docs.where("doc_id < 300"), docs, docs):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(part, model, cache).collect()}
    assert got == {i + 1: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in texts})  # nothing was encoded twice
    assert token_counts.count_tokens(docs.limit(0), model, cache).count() == 0


def test_token_counts_with_repeated_and_missing_identifiers(spark, model, tmp_path):
    rows = [(1, "one text"), (1, "another, much longer text"), (None, "no identifier"), (None, "none here either"), (1, "one text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = token_counts.count_tokens(docs, model, str(tmp_path / "counts")).collect()
    assert collections.Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == collections.Counter(
        (i, len(t), len(library.encode(t))) for i, t in rows)


def test_texts_are_judged_in_small_runs(monkeypatch):
    sizes, measure = [], quality.measure
    monkeypatch.setattr(quality, "measure", lambda column, shapes=True: sizes.append(column.nbytes) or measure(column, shapes))
    batch = pa.RecordBatch.from_pydict({"id": list(range(400)), "text": ["Some plain words. " * 600] * 400})
    found = list(quality._each(quality._vote, with_shapes=False)(iter([batch])))
    assert sum(b.num_rows for b in found) == 400 and max(sizes) < 2_000_000


def test_words_known_to_an_encoder_are_bounded(model):
    pieces = piece_lattice.PieceModel(model, 2)
    for start in range(0, 480_000, 60_000):
        texts = pa.array([" ".join(f"{k:08d}" for k in range(start, start + 60_000))])
        assert pieces.encode(texts)[0]
        assert pieces.characters <= 3_000_000


def test_segmentations(model):
    pieces = piece_lattice.PieceModel(model, 5)

    def every(text, at=0):
        text = text if at else "▁" + text.replace(" ", "▁")
        if at == len(text):
            return [0.0]
        found = []
        for end in range(at + 1, len(text) + 1):
            if text[at:end] in pieces.pieces:
                found += [pieces.pieces[text[at:end]][1] + s for s in every(text, end)]
        if text[at] not in pieces.pieces:
            found += [pieces.byte_cost * len(text[at].encode()) + s for s in every(text, at + 1)]
        return found

    for text in ["the end", "a b", "hello 🙂x", " ab", "ab  ", "in the\nend", "x", "🙂"]:
        got = pieces.encode(pa.array([text]))[0]
        assert [s for s, _ in got] == pytest.approx(sorted(every(text), reverse=True)[:5])
        assert len({ids for _, ids in got}) == len(got)
        assert all(pieces.decode(np.frombuffer(ids, np.int32)) == text for _, ids in got)


def test_encode_and_decode(spark, texts, model):
    docs = make_docs(spark, texts)
    encoded = piece_lattice.encode(docs, model, n_best=3).cache()
    assert {r.doc_id: r.text for r in piece_lattice.decode(encoded, model).collect()} == {
        i + 1: t or "" for i, t in enumerate(texts)}
    assert all(list(r.scores) == sorted(r.scores, reverse=True) and r.restored for r in encoded.collect())
    odd = piece_lattice.encode(make_docs(spark, ["a\u2581b", "a b", " ", None]), model).collect()
    assert [r.restored for r in sorted(odd, key=lambda r: r.doc_id)] == [False, True, True, True]
    assert piece_lattice.encode(docs.limit(0), model).count() == 0


# --- quality ----------------------------------------------------------------------------------

def test_quality_against_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    judged = queries.document_quality(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    found = judged.join(labels, "doc_id").toPandas()
    assert judged.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    good, bad = found[found["quality"] == 1], found[found["quality"] == 0]
    assert good["accepted"].mean() > 0.98 and bad["accepted"].mean() < 0.1


def test_quality_of_odd_tables(spark, texts):
    docs = make_docs(spark, texts)
    got = {r.doc_id: r for r in quality.classify(docs).collect()}
    assert len(got) == len(texts) and not got[1].accepted and not got[2].accepted
    assert quality.classify(docs.limit(0)).count() == 0
    assert quality.classify(docs.where("text is null")).count() == 1


def test_shards_are_placed_without_the_texts(spark, monkeypatch):
    ordered = []
    place = sharding.with_global_position
    monkeypatch.setattr(sharding, "with_global_position",
                        lambda df, *args, **more: ordered.append(df.columns) or place(df, *args, **more))
    docs = spark.createDataFrame([(i // 2, f"text {i // 4}", i) for i in range(40)], "doc_id long, text string, n int")
    rows = sharding.hilbert_shards(docs, "doc_id", {"n": F.col("n")}, 3, copies_by=F.col("text")).collect()
    assert sorted(r.n for r in rows) == list(range(40))
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (13, 14)
    assert ordered and not any({"_row", "text"} & set(columns) for columns in ordered)
