"""Token alignment against a plain Python version, on texts made up for the tests."""

import collections
import hashlib
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kestrel.llm import token_alignment
from kestrel.llm.queries import tokenizer_file


def brute_force(texts):
    """Expected columns by row, one token and one link at a time."""
    a_side = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file())
    characters = token_alignment._byte_characters()

    def ends(tokens):
        total, out = 0, []
        for token in tokens:
            total += len(token)
            out.append(total)
        return out

    rows = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        b = b_side.encode(text or "")
        a_bytes = [bytes(characters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_side.id_to_piece, b))]
        spelled = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != spelled or b"".join(b_bytes) != spelled:
            rows.append(([], []))
            continue
        cuts = sorted(set(ends(a_bytes)) & set(ends(b_bytes)))
        groups = [([], []) for _ in cuts]
        for side, (ids, tokens) in enumerate([(a.ids, a_bytes), (b, b_bytes)]):
            for token, end in zip(ids, ends(tokens)):
                groups[next(i for i, cut in enumerate(cuts) if end <= cut)][side].append(token)
        rows.append((groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = collections.Counter(pair for _, links in rows for pair in set(links))
    most = collections.defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for groups, links in rows:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "house", "Straße", "naïve", "日本語", "🙂", "xqzvw", "unbelievable", "1234567", "\t", "\n\n", "",
             "<|endoftext|>", "</s>", "<0x41>", "don't", "é", "aaaaaaa", "return(x);", " ", "\r\n", "\0"]
    out = [None, "", " ", "  ", "\n", "▁", "has ▁ inside", " lead", "trail ", "word", "a" * 3000, "ab🙂" * 400, "é" * 500]
    out += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(120)]
    return out + out[20:50]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.mark.parametrize("broadcast_rows", [None, 10])
def test_alignment(spark, texts, broadcast_rows, monkeypatch):
    if broadcast_rows:  # pairs of too many kinds to send whole to every task
        monkeypatch.setattr(token_alignment.join_groups, "__defaults__", (broadcast_rows,))
    docs = spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row int, id string, pairs string").repartition(3)
    got = token_alignment.align_tokens(
        docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file()).toPandas().sort_values("doc_id")
    assert got["doc_id"].tolist() == list(range(len(texts)))
    assert list(got[COLUMNS].itertuples(index=False, name=None)) == brute_force(texts)


def test_pairs_are_added_up_in_parts(monkeypatch, texts):
    aligner = token_alignment.load(tokenizer_file("byte_bpe_50k.json"), tokenizer_file())
    some = [t or "" for t in texts]
    whole = aligner.align(some)
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 7)
    assert aligner.align(some) == whole


def test_missing_identifiers_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (4, "one"), (4, None)], "doc_id long, text string")
    run = lambda d: token_alignment.align_tokens(d, tokenizer_file("byte_bpe_50k.json"), tokenizer_file())
    got = sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in run(docs).collect())
    assert got == [(0, 1, 3), (0, 1, 3), (4, 0, 0), (4, 1, 3)]
    assert run(docs.limit(0)).count() == 0
