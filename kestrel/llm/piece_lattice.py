"""SentencePiece encoding with the n best segmentations, and decoding.

All ways to cut a text into vocabulary pieces form a lattice; a segmentation's
score is the sum of its pieces' scores.  A forward Viterbi pass finds the best
score from the start to every position.  These are exact estimates of what
remains for an A* search that runs backward from the end, so the search
reaches segmentations in order of score and expands little else.

No piece reaches over the start of a word, so the lattice of a text is a chain
of word lattices.  The forward pass runs over many distinct words at once and also
tells what each word's second choice would cost; the search then runs for the
words whose change costs a text least.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.hashing import mix, slices

SPACE = "▁"
CHARACTERS_REMEMBERED = 3_000_000  # of known words, within a task
TEXT_BYTES = 1 << 20  # encoded at once; the working lists take many times as much
LONG_WORD = 40  # characters from which a word is searched by itself
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.array([1] + [_BASE] * LONG_WORD, np.uint64))
_SLOT = np.uint64(44)
_INVERSES = np.cumprod(np.array([1] + [pow(_BASE, -1, 1 << 64)] * LONG_WORD, np.uint64))


class PieceModel:
    """Pieces and scores of a SentencePiece model file, with search and decoding."""

    def __init__(self, model: bytes, n_best: int):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n_best = n_best
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(source.vocab_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                if SPACE not in piece.lstrip(SPACE):
                    self.pieces[piece] = i, source.get_score(i)
        self.spelled = pa.array(self.bytes_of, pa.binary())
        self.longest = max(map(len, self.pieces))
        # A character without a piece is spelled in bytes, at a cost beyond any piece's.
        self.byte_cost = min(s for _, s in self.pieces.values() if s > -1e8) - 10
        self.forget()
        keys = np.array([self._sums([p])[-1, 0] for p in self.pieces if len(p) <= LONG_WORD], np.uint64)
        values = np.array([v for p, v in self.pieces.items() if len(p) <= LONG_WORD])
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], values[order, 0].astype(np.int32), values[order, 1]
        # High bits of a hash lead to the few sorted keys that share them.
        per_slot = np.bincount((self.keys >> _SLOT).astype(np.int64), minlength=1 << 20)
        self.likely, self.most = per_slot > 0, int(per_slot.max())
        self.slots = np.minimum(np.cumsum(per_slot) - per_slot, len(self.keys) - 1)

    def forget(self) -> None:
        """Known words by number, with best score, loss of the second choice, and ids (joined, and where they end)."""
        self.known: dict[str, int] = {}
        self.characters = 0
        self.best, self.loss, self.joined = np.zeros(0), np.zeros(0), np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.searched: dict[str, list[tuple[float, bytes]]] = {}

    @staticmethod
    def _sums(words: list[str]) -> np.ndarray:
        """Running hash sums over the characters of words of one length, by position."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        codes = mix(codes.reshape(len(words), -1).T.astype(np.uint64) + np.uint64(1))
        sums = np.zeros((len(codes) + 1, len(words)), np.uint64)
        np.cumsum(codes * _POWERS[:len(codes), None], axis=0, out=sums[1:])
        return sums

    def learn(self, words: list[str]) -> None:
        """Forward and backward Viterbi passes over new words, all of one length at a time."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word) + 1, []).append(word)
        found = []
        for length, group in by_length.items():
            for start in range(0, len(group), 4096):
                some = group[start:start + 4096]
                whole = np.zeros(len(some), bool)
                if length <= LONG_WORD:
                    whole, *results = self._viterbi(some, length)
                    some = [w for w, ok in zip(some, whole.tolist()) if ok] + [w for w, ok in zip(some, whole.tolist()) if not ok]
                    found.append(results)
                found += map(self._one_by_one, some[whole.sum():])
                self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
        best, loss, sizes, ids = zip(*found)
        self.best, self.loss = np.concatenate([self.best, *best]), np.concatenate([self.loss, *loss])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.joined = np.concatenate([self.joined, *ids])

    def _one_by_one(self, word: str) -> tuple[list[float], list[float], list[int], np.ndarray]:
        found = self.search(word, 2)
        ids = np.frombuffer(found[0][1], np.int32)
        return [found[0][0]], [found[0][0] - found[1][0] if len(found) > 1 else np.inf], [len(ids)], ids

    def _viterbi(self, words: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which words could be done at once; their best scores, losses, numbers of pieces, and ids."""
        sums = self._sums([SPACE + w.replace(" ", SPACE) for w in words])
        edges, ids = {}, {}  # by length of the piece, then start, then word
        for size in range(1, min(n, self.longest) + 1):
            keys = (sums[size:] - sums[:-size]) * _INVERSES[:n - size + 1, None]
            edges[size], ids[size] = np.full(keys.shape, -np.inf), np.zeros(keys.shape, np.int32)
            slots = (keys.ravel() >> _SLOT).astype(np.int64)
            likely = np.flatnonzero(self.likely[slots])
            wanted, at = keys.ravel()[likely], self.slots[slots[likely]]
            for _ in range(self.most - 1):
                at = np.minimum(at + (self.keys[at] < wanted), len(self.keys) - 1)
            right = self.keys[at] == wanted
            edges[size].ravel()[likely[right]] = self.scores[at[right]]
            ids[size].ravel()[likely[right]] = self.ids[at[right]]
        # ASCII characters without a piece, such as line ends, are one byte piece each.
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), -1).T
        lacking = ~np.isfinite(edges[1][1:]) & (codes < 128)
        edges[1][1:][lacking] = self.byte_cost
        ids[1][1:][lacking] = np.array(self.byte_ids, np.int32)[codes[lacking]]
        whole = np.isfinite(edges[1]).all(axis=0)  # other characters take several bytes
        before = np.full((n + 1, len(words)), -np.inf)
        after, last = before.copy(), np.zeros((n + 1, len(words)), np.int64)
        before[0] = after[n] = 0
        for end in range(1, n + 1):
            for size in range(1, min(end, self.longest) + 1):
                score = before[end - size] + edges[size][end - size]
                np.copyto(last[end], size, where=score > before[end])
                np.maximum(before[end], score, out=before[end])
        for start in range(n - 1, -1, -1):
            for size in range(1, min(n - start, self.longest) + 1):
                np.maximum(after[start], edges[size][start] + after[start + size], out=after[start])
        # Follow the best path back; any other segmentation has a piece that is not on it.
        path = np.full((n, len(words)), -1, np.int32)
        at, column = np.full(len(words), n), np.flatnonzero(whole)
        while len(column := column[at[column] > 0]):
            sizes = last[at[column], column]
            for size in np.unique(sizes):
                some = column[sizes == size]
                start = at[some] - size
                path[start, some] = ids[size][start, some]
                edges[size][start, some] = -np.inf
            at[column] -= sizes
        second = np.full(len(words), -np.inf)
        for size, scores in edges.items():
            np.maximum(second, (before[:n - size + 1] + scores + after[size:]).max(axis=0), out=second)
        path = path.T[whole]
        return whole, before[n, whole], (before[n] - second)[whole], (path >= 0).sum(axis=1), path[path >= 0]

    def search(self, word: str, n_best: int) -> list[tuple[float, bytes]]:
        """The ``n_best`` segmentations of ``word``, best first, as score and packed ids."""
        word = SPACE + word.replace(" ", SPACE)
        n = len(word)
        best = [0.0] + [-np.inf] * n
        for end in range(1, n + 1):
            best[end] = max(best[start] + score for start, _, score in self._ending(word, end))
        found: list[tuple[float, bytes]] = []
        # Among equals the entry closest to the start comes first, or ties would all be opened.
        ahead: list[tuple] = [(-best[n], n, 0, 0.0, None)]
        pushed = 0
        while ahead and len(found) < n_best:
            _, position, _, behind, path = heapq.heappop(ahead)
            if position == 0:
                ids: list[int] = []
                while path is not None:
                    ids += path[0]
                    path = path[1]
                found.append((behind, np.array(ids, np.int32).tobytes()))
                continue
            for start, here, score in self._ending(word, position):
                pushed += 1
                total = behind + score
                heapq.heappush(ahead, (-(total + best[start]), start, pushed, total, (here, path)))
        return found

    def _ending(self, word: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Start, ids and score of every piece that ends at ``end``."""
        found = []
        for start in range(max(0, end - self.longest), end):
            piece = self.pieces.get(word[start:end])
            if piece is not None:
                found.append((start, piece[:1], piece[1]))
        if word[end - 1] not in self.pieces:
            spelled = word[end - 1].encode("utf-8", "replace")
            found.append((end - 1, tuple(self.byte_ids[b] for b in spelled), self.byte_cost * len(spelled)))
        return found

    def encode(self, texts: pa.Array) -> list[list[tuple[float, bytes]]]:
        """The ``n_best`` segmentations of each text, best first."""
        words, counts = split_words(pc.replace_substring(texts, SPACE, " "))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        missing = [w for w in distinct if w not in self.known]
        if missing and self.characters + sum(map(len, missing)) > CHARACTERS_REMEMBERED:
            self.forget()
            missing = distinct
        if missing:
            self.characters += sum(map(len, missing))
            self.learn(missing)
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.joined[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], sizes)]
        best = np.bincount(np.repeat(np.arange(len(counts)), counts), self.best[at], len(counts)).tolist()
        losses, bounds, found = self.loss[at], np.concatenate(([0], np.cumsum(counts))).tolist(), []
        for text, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            packed = ids[ends[first]:ends[last]].tobytes()
            found.append([(best[text], packed)])
            if self.n_best > 1 and last > first:
                found[-1] += self._others(words[first:last], packed, (ends[first:last + 1] - ends[first]) * 4,
                                          losses[first:last], best[text])
        return found

    def _others(self, words: pa.Array, ids: bytes, ends: np.ndarray, losses: np.ndarray,
                best: float) -> list[tuple[float, bytes]]:
        """The next best segmentations: they change only the words that lose least."""
        limit = np.partition(losses, min(self.n_best, len(words)) - 1)[:self.n_best - 1].max()
        cheapest = np.flatnonzero((losses <= limit) & (losses < np.inf))
        cheapest = np.sort(cheapest[np.argsort(losses[cheapest], kind="stable")][:self.n_best - 1]).tolist()
        options = []
        for at in cheapest:
            word, own = words[at].as_py(), ids[ends[at]:ends[at + 1]]
            if word not in self.searched:
                self.searched[word] = [(float(self.best[self.known[word]]), own),
                                       *(o for o in self.search(word, self.n_best) if o[1] != own)]
            options.append(self.searched[word])
        start = (0,) * len(options)
        heap, seen, out = [(0.0, start)], {start}, []
        while heap and len(out) < self.n_best:
            loss, choice = heapq.heappop(heap)
            changed, done = [], 0
            for at, option, c in zip(cheapest, options, choice):
                changed += ids[done:ends[at]], option[c][1]
                done = ends[at + 1]
            out.append((best - loss, b"".join([*changed, ids[done:]])))
            for k, option in enumerate(options):
                more = choice[:k] + (choice[k] + 1,) + choice[k + 1:]
                if more[k] < len(option) and more not in seen:
                    seen.add(more)
                    heapq.heappush(heap, (loss + option[choice[k]][0] - option[more[k]][0], more))
        return out[1:]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space put before it."""
        text = b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:]

    def restores(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """For each segmentation, whether it decodes to its text."""
        decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.spelled.take(ids.values)), b"")
        spaced = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
        return pc.or_(pc.equal(decoded, spaced), pc.and_(pc.equal(texts, ""), pc.equal(decoded, b"")))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has.

    Cuts before each word, dropping one space there; other spaces stay in front.
    """
    spaced = pc.or_(pc.or_(pc.match_substring(texts, "  "), pc.starts_with(texts, " ")), pc.equal(texts, ""))
    plain = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
    if len(plain) < len(texts):
        order = np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable")
        other = pa.array(map(_split_spaced, texts.filter(spaced).to_pylist()), plain.type)
        plain = pa.concat_arrays([plain, other]).take(pa.array(np.argsort(order)))
    return plain.flatten(), pc.list_value_length(plain).to_numpy()


def _split_spaced(text: str) -> list[str]:
    words, out, spaces = text.split(" "), [], 0
    for word in words[:-1]:
        if word:
            out.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return [*out, " " * spaces + words[-1]] if text else []


@lru_cache(maxsize=1)
def load(model: bytes, n_best: int) -> PieceModel:
    return PieceModel(model, n_best)


def encode(docs: DataFrame, model: bytes, n_best: int = 2, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Piece ids and scores of the ``n_best`` segmentations of every text.

    Returns ``id_col, piece_ids, n_pieces, scores, other_ids, restored``: ids and length
    of the best segmentation, the scores of all (best first), the ids of the
    others, and whether the best one decodes to the text (not if the text itself holds the
    character that stands for spaces).  ``model`` is the content of a model file that keeps texts as they
    are.  Characters without a piece are spelled in UTF-8 bytes.  NULL counts as
    the empty text: no pieces, one score of 0.  Texts with fewer
    segmentations return them all.  Segmentations with equal scores come in a
    fixed order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model, n_best)
        try:
            for batch in batches:
                for row, texts in slices(batch.column(1), TEXT_BYTES):
                    texts = texts.cast(pa.string())
                    found = pieces.encode(texts)
                    best = _id_lists([f[0][1] for f in found])
                    others = np.cumsum([0] + [len(f) - 1 for f in found])
                    yield pa.RecordBatch.from_pydict({
                        "id": batch.column(0).slice(row, len(texts)), "piece_ids": best,
                        "n_pieces": pc.list_value_length(best), "scores": pa.array(
                            [[score for score, _ in f] for f in found], pa.list_(pa.float64())),
                        "other_ids": pa.ListArray.from_arrays(
                            pa.array(others, pa.int32()), _id_lists([ids for f in found for _, ids in f[1:]])),
                        "restored": pieces.restores(best, texts)})
        finally:
            pieces.forget()  # the worker process goes on to serve other jobs

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {kind}, piece_ids array<int>, n_pieces int, scores array<double>, other_ids array<array<int>>, restored boolean"
    ).withColumnRenamed("id", id_col)


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(ids) // 4 for ids in packed])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """``id_col, text`` from piece ids; NULL ids give the empty text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = load(model, 1)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "text": [
                "" if ids is None else pieces.decode(np.asarray(ids, np.int64)) for ids in batch["ids"]]})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
