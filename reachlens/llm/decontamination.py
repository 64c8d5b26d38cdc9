"""Benchmark passages in documents, found by the q-gram lemma.

Benchmark items are cut into overlapping probes, so that every stretch of m characters
lies within one. A stretch that occurs in a text with at most k edits shares at least
m + 1 - q - k * q of its q-grams with that place, and all of those lie on neighbouring diagonals (place in the text minus
place in the probe). So shared q-grams are counted in overlapping bands of
diagonals, stretches that reach the bound in a band are kept, and an alignment within
the band decides. Texts are compared in lower case with single blanks for everything in ASCII
but letters and digits.

Probes are the stated query set: blocks of a bounded size go to all tasks in turn, so
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import as_text, slices

Q = 10
#: Diagonals by which a band moves on; it is wider by the most edits.
STRIDE = 8
#: Stretches that are aligned at a time.
ROWS = 1 << 14
PLAIN = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))


def normalised(text: str) -> str:
    return b" ".join(text.lower().encode().translate(PLAIN).split()).decode()


def codes(texts: list[str], gap: int) -> np.ndarray:
    """Code points of the texts with ``gap`` zeros between them and around them all."""
    zeros = "\0" * gap
    return np.frombuffer((zeros + zeros.join(texts) + zeros).encode("utf-32-le"), np.uint32)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that starts at each place."""
    def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        both = first * np.uint64(0x9E3779B97F4A7C15) + second
        return (both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    one = points.astype(np.uint64)
    two = pair(one[:-1], one[1:])
    four = pair(two[:-2], two[2:])
    return pair(pair(four[:-4], four[4:])[:-2], two[8:])  # 4 + 4 + 2 = Q


class Probes(NamedTuple):
    """A block of probes with an index of their q-grams."""

    items: np.ndarray
    texts: list[np.ndarray]
    lengths: np.ndarray
    edits: np.ndarray
    least: np.ndarray
    maybe: np.ndarray
    grams: np.ndarray
    begins: np.ndarray
    probe: np.ndarray
    offset: np.ndarray


def index(items: list, texts: list[str], length: int, edit_rate: float) -> Probes:
    points = [np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts]
    sizes = np.minimum([len(p) for p in points], length)
    edits = (sizes * edit_rate + 1e-9).astype(np.int64)
    hashes = [gram_hashes(p) for p in points]
    counts = [len(h) for h in hashes]
    every, probe = np.concatenate(hashes), np.repeat(np.arange(len(texts)), counts)
    offset = np.concatenate([np.arange(n) for n in counts])
    order = np.argsort(every, kind="stable")
    grams, begins = np.unique(every[order], return_index=True)
    maybe = np.zeros(1 << 20, bool)
    maybe[grams >> np.uint64(44)] = True
    return Probes(np.array(items, object), points, sizes, edits, np.maximum(1, sizes + 1 - Q - edits * Q), maybe, grams,
                  np.r_[begins, len(order)], probe[order], offset[order])


def candidates(points: np.ndarray, probes: Probes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(probe, start of the stretch in it, first place in the text) wherever enough q-grams are shared."""
    if len(points) < Q:
        return (np.zeros(0, np.int64),) * 3
    hashes = gram_hashes(points)
    at = np.flatnonzero(probes.maybe[hashes >> np.uint64(44)])
    gram = np.searchsorted(probes.grams, hashes[at])
    same = probes.grams[np.minimum(gram, len(probes.grams) - 1)] == hashes[at]
    at, gram = at[same], gram[same]
    counts = probes.begins[gram + 1] - probes.begins[gram]
    hit = np.repeat(probes.begins[gram] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
    probe, diagonal = probes.probe[hit], np.repeat(at, counts) - probes.offset[hit]
    band = diagonal // STRIDE
    lower = diagonal % STRIDE < probes.edits[probe]  # also in the band before
    keys = np.r_[probe, probe[lower]] * (1 << 40) + np.r_[band, band[lower] - 1] + (1 << 20)
    offset = np.r_[probes.offset[hit], probes.offset[hit][lower]]
    keys, key, shared = np.unique(keys, return_inverse=True, return_counts=True)
    probe, band = keys >> 40, (keys & ((1 << 40) - 1)) - (1 << 20)
    enough = shared >= probes.least[probe]
    probe, band = probe[enough], band[enough]
    if not len(probe):
        return (np.zeros(0, np.int64),) * 3
    # q-grams that each stretch shares, from running sums over the places in the probe
    number, width = np.cumsum(enough) - 1, max(map(len, probes.texts)) + 1
    held = np.bincount(number[key[enough[key]]] * width + offset[enough[key]] + 1, minlength=len(probe) * width)
    sums = np.cumsum(held.reshape(-1, width), 1)
    starts, lengths = np.arange(width), probes.lengths[probe]
    ends = np.minimum(starts + lengths[:, None] + 1 - Q, width - 1)
    inside = starts + lengths[:, None] <= np.array([len(probes.texts[p]) for p in probe])[:, None]
    row, start = np.nonzero(inside & (np.take_along_axis(sums, ends, 1) - sums >= probes.least[probe][:, None]))
    return probe[row], start, band[row] * STRIDE + start


def banded_edits(points: np.ndarray, probes: Probes, probe: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Fewest edits that turn each stretch of a probe into one of the text within its band."""
    if not len(probe):
        return np.zeros(0, np.int64)
    if len(probe) > ROWS:
        return np.concatenate([banded_edits(points, probes, probe[i:i + ROWS], start[i:i + ROWS], first[i:i + ROWS])
                               for i in range(0, len(probe), ROWS)])
    width, sizes = STRIDE + int(probes.edits.max()), probes.lengths[probe]
    pattern = np.zeros((len(probe), sizes.max()), np.uint32)
    for row, p in enumerate(probe):
        pattern[row, :sizes[row]] = probes.texts[p][start[row]:start[row] + sizes[row]]
    lanes = np.arange(width)
    cost, best = np.zeros((len(probe), width), np.int64), np.zeros(len(probe), np.int64)
    for step in range(sizes.max()):
        place = first[:, None] + step + lanes
        inside = (place >= 0) & (place < len(points))
        text = np.where(inside, points[np.clip(place, 0, len(points) - 1)], 0)
        cost, below = cost + (text != pattern[:, step:step + 1]), cost[:, 1:] + 1
        # a character of the probe without a partner moves one diagonal down,
        cost[:, :-1] = np.minimum(cost[:, :-1], below)
        # characters of the text without a partner move up
        cost = np.minimum.accumulate(cost - lanes, 1) + lanes
        best = np.where(sizes == step + 1, cost.min(1), best)
    return best


def matches(texts: list[str], probes: Probes) -> pd.DataFrame:
    """(row, item, place, edits): for each text and probe that occurs in it, the best place."""
    texts = [normalised(text) for text in texts]
    # each zero takes an edit, so no stretch that goes on in the next text stays within the limit
    gap = int(probes.edits.max()) + 1
    points = codes(texts, gap)
    probe, start, first = candidates(points, probes)
    edits = banded_edits(points, probes, probe, start, first)
    near = edits <= probes.edits[probe]
    probe, first, edits = probe[near], first[near], edits[near]
    begins = np.cumsum([gap] + [len(text) + gap for text in texts])
    middle = first + STRIDE // 2 + probes.lengths[probe] // 2
    row = np.clip(np.searchsorted(begins, middle, "right") - 1, 0, len(texts) - 1)
    found = pd.DataFrame({"row": row, "probe": probe, "place": np.maximum(0, first - begins[row]), "edits": edits})
    found = found.sort_values(["row", "probe", "edits", "place"]).drop_duplicates(["row", "probe"])
    return found.assign(item=probes.items[found["probe"].to_numpy()])


def cut_probes(benchmark: DataFrame, length: int, least: int) -> DataFrame:
    """(item_id, probe): pieces that start every ``length`` characters and overlap so far that
    each stretch of ``length`` lies within one; shorter items are one probe if they have ``least``."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [normalised(text or "") for text in frame["text"]]
            starts = [range(0, max(1, len(t) - length + 1), length) if len(t) >= least else [] for t in texts]
            rows = [(item, text[start:start + 2 * length - 1])
                    for item, text, own in zip(frame["item_id"], texts, starts) for start in own]
            yield pd.DataFrame(rows, columns=["item_id", "probe"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return (benchmark.select("item_id", "text").where("item_id is not null")
            .mapInPandas(cut, f"item_id {kind}, probe string").distinct())


def contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 80, edit_rate: float = 0.05,
                 least: int = 40, block: int = 10_000) -> DataFrame:
    """(doc_id, item_id, probes, edits, place) for every document that holds part of an item.

    A part is ``length`` characters of the item with at most ``edit_rate`` edits per
    character, or a whole item of ``least`` characters or more. ``probes`` counts the
    pieces of the item, one every ``length`` characters, in which parts were found, ``edits`` is that of the best and ``place`` the first, in characters of
    the normalised text. Shorter items are not looked for. ``block`` probes are sent to
    the tasks at a time; more take further passes. Null and empty texts hold nothing;
    rows that repeat a doc_id are taken together, and rows without one are reported
    under null. An empty benchmark gives no rows.
    """
    if length * edit_rate * Q >= length - Q or least < 2 * Q:
        raise ValueError("so many edits leave no shared q-grams to count")
    probes = cut_probes(benchmark, length, least)
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits long, place long"
    blocks = max(1, ceil(probes.count() / block))

    def search(sent):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = index(*sent.value, length, edit_rate)
            for batch in slices(batches):
                found = matches(as_text(batch["text"]), known)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(found["row"], pa.int64())), pa.array(found["item"].tolist(), batch_type),
                     pa.array(found["edits"], pa.int64()), pa.array(found["place"], pa.int64())],
                    ["doc_id", "item_id", "edits", "place"])
        return find

    from pyspark.sql.pandas.types import to_arrow_type
    batch_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    result = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        rows = probes.where(F.pmod(F.xxhash64("item_id", "probe"), F.lit(blocks)) == number).collect()
        if rows:
            sent = docs.sparkSession.sparkContext.broadcast(tuple(map(list, zip(*rows))))
            result = result.unionByName(docs.select("doc_id", "text").mapInArrow(search(sent), schema))
    return result.groupBy("doc_id", "item_id").agg(F.count("*").alias("probes"), F.min("edits").alias("edits"),
                                                   F.min("place").alias("place"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold part of a benchmark item; rows without a doc_id stay."""
    found = contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
