"""Removal of word sequences that already occur elsewhere in the corpus.

A window of ``width`` words can only be repeated if every shorter window in it
is. The search therefore starts at short windows and doubles the length: at each
length every window still in question is represented by the shorter window in it
with the smallest hash, which equal windows choose alike, and only those whose
representative is repeated are looked at again at twice the length. At full
width the window that starts first stays, and the words of the others go.

Each length is one shuffle of (hash, place) rows. Occurrences within one batch
of documents are settled before the shuffle: one of them goes out under the hash,
the others under keys of their own, so a passage that a third of the corpus
shares sends one row per batch to its task and not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachlens.llm.batches import as_bytes, slices

STEP = np.uint64(0x9E3779B97F4A7C15)
SPREAD = np.uint64(0xBF58476D1CE4E5B9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    values = (values ^ (values >> np.uint64(31))) * SPREAD
    return values ^ (values >> np.uint64(29))


class Windows:
    """Hashes of the word windows of a batch of texts, by length."""

    def __init__(self, texts: list[bytes], shortest: int, width: int):
        words = [text.split() for text in texts]
        counts = np.array([len(w) for w in words], np.int64)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.place = np.arange(len(self.text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.width = width
        one = mixed(np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, len(self.text)))
        size = max(0, len(one) - shortest + 1)
        short = np.zeros(size, np.uint64)
        for at in range(shortest):
            short = mixed(short * STEP + one[at:at + size])
        self.hashes, self.length = short, shortest
        last = max(0, len(one) - width + 1)
        #: Starts of the windows of full width that lie within one text.
        self.starts = np.flatnonzero(self.text[:last] == self.text[width - 1:]) if last else np.arange(0)

    def double(self) -> None:
        first, second = self.hashes[:-self.length], self.hashes[self.length:]
        self.hashes, self.length = mixed(first * STEP + second), 2 * self.length

    def representatives(self) -> np.ndarray:
        """For each start: where the window of the current length with the smallest hash begins."""
        span = self.width - self.length + 1
        if span == 1 or not len(self.starts):
            return self.starts
        view = np.lib.stride_tricks.sliding_window_view(self.hashes, span)
        return np.concatenate([part + view[part].argmin(1) for part in
                               np.array_split(self.starts, 1 + len(self.starts) // 65_536)])

    def keep(self, representatives: np.ndarray, repeated: list[np.ndarray]) -> None:
        """Drop the starts whose representative isn't among the places in ``repeated``, by text."""
        begin = np.searchsorted(self.text, np.arange(len(repeated)))
        alive = np.zeros(len(self.text), bool)
        alive[np.concatenate([b + r for b, r in zip(begin, repeated)])] = True
        self.starts = self.starts[alive[representatives]]


def _settle(hashes: np.ndarray, order: np.ndarray, place: np.ndarray,
            last: bool) -> tuple[np.ndarray, np.ndarray]:
    """(keys to shuffle by, whether a window is already known to be repeated).

    At the last length a window counts as repeated if an equal one comes before it."""
    by = np.lexsort((place, order, hashes))
    h, o, p = hashes[by], order[by], place[by]
    new = np.r_[True, h[1:] != h[:-1]] if len(h) else np.zeros(0, bool)
    group = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    first = (o == o[group]) & (p == p[group])  # a repeated row ties with the first
    more = np.bincount(group, minlength=len(h))[group] > 1 if len(h) else new
    keys, known = np.empty_like(hashes), np.empty(len(h), bool)
    known[by] = ~first if last else more
    own = mixed(h + mixed((o.astype(np.uint64) << np.uint64(32)) + p.astype(np.uint64)))
    keys[by] = np.where(first if last else new, h, own)
    return keys, known


def _covering(at: np.ndarray, text: np.ndarray, known: np.ndarray, width: int) -> np.ndarray:
    """Drop windows known to be repeated whose words others of the same run cover: the
    first and last of a run stay, and those ``width`` apart in between."""
    joined = known[1:] & known[:-1] & (at[1:] == at[:-1] + 1) & (text[1:] == text[:-1])
    begins, ends = np.r_[True, ~joined][:len(at)], np.r_[~joined, True][:len(at)]
    run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    return ~known | begins | ends | ((np.arange(len(at)) - run) % width == 0)


def repeated_windows(docs: DataFrame, shortest: int, doublings: int) -> DataFrame:
    """(doc_id, copy, places): starts of the windows that also start earlier."""
    width, kind = shortest << doublings, docs.schema["doc_id"].dataType.simpleString()

    def level(number: int):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = Windows(as_bytes(batch["text"]), shortest, width)
                for _ in range(number - 1):
                    found.double()
                if number:
                    repeated = [np.array(p, np.int64) for p in batch["places"].to_pylist()]
                    found.keep(found.representatives(), repeated)
                    found.double()
                # neighbouring windows often have the same representative
                at = np.unique(found.representatives())
                text = found.text[at]
                order = pc.rank(batch["doc_id"], null_placement="at_start", tiebreaker="min").to_numpy()
                keys, known = _settle(found.hashes[at], order[text], found.place[at], number == doublings)
                if number == doublings:
                    needed = _covering(at, text, known, width)
                    at, text, keys, known = at[needed], text[needed], keys[needed], known[needed]
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(known), batch["doc_id"].take(rows),
                     batch["copy"].take(rows), pa.array(found.place[at], pa.int32())],
                    ["key", "known", "doc_id", "copy", "place"])
        return find

    schema = f"key long, known boolean, doc_id {kind}, copy int, place int"
    rows = docs.mapInArrow(level(0), schema)
    for number in range(1, doublings + 1):
        alike = F.count("*").over(Window.partitionBy("key"))
        again = _by_document(rows.withColumn("again", F.col("known") | (alike > 1)))
        rows = _joined(docs, again, "inner").mapInArrow(level(number), schema)
    earlier = F.rank().over(Window.partitionBy("key").orderBy("doc_id", "place"))
    return _by_document(rows.withColumn("again", F.col("known") | (earlier > 1)))


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.where("again").groupBy("doc_id", "copy").agg(F.collect_list("place").alias("places"))


def _joined(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with their places; documents are shuffled alike for every length."""
    places = places.toDF("id", "number", "places")
    same = docs["doc_id"].eqNullSafe(places["id"]) & (docs["copy"] == places["number"])
    return docs.join(places, same, how).select("doc_id", "copy", "text", "places")


def remove_repeats(docs: DataFrame, shortest: int = 10, doublings: int = 1) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_sha256 and kept_text.

    Words are separated by ASCII white space. Windows have ``shortest`` times two
    to the power ``doublings`` words (20 by default). Each word covered by a window
    that also starts earlier, in a document of smaller doc_id or earlier in the
    same document, is removed; kept words are joined by one space. A null text has
    no words, texts shorter than a window lose none. Rows that repeat a doc_id and
    its text give the same result, as neither comes first. A missing doc_id sorts
    before all others.
    """
    width, kind = shortest << doublings, docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.hash("text").alias("copy"), "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, digests, kept = [], [], [], []
            for text, places in zip(as_bytes(batch["text"]), batch["places"].to_pylist()):
                words = text.split()
                n_words.append(len(words))
                if places:
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[places] += 1
                    edges[np.array(places) + width] -= 1
                    words = list(compress(words, (np.cumsum(edges)[:-1] == 0).tolist()))
                kept.append(b" ".join(words))
                n_removed.append(n_words[-1] - len(words))
                digests.append(hashlib.sha256(kept[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    found = _joined(texts, repeated_windows(texts, shortest, doublings), "left")
    return found.mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")
