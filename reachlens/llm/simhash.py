"""Near-duplicate documents by SimHash with pivot distance tables.

Equal fingerprints collapse first. For each distinct fingerprint the Hamming
distances to fixed reference fingerprints (pivots) are tabled. Two fingerprints
within ``max_bits`` of each other differ by at most ``max_bits`` in every column
of that table, so pairs with a larger difference in any column are discarded and
only the survivors are compared bit by bit.

Only fingerprints that agree in one of ``max_bits + 1`` blocks of bits can be
that close, so the tables are compared within blocks, never across all rows. A
block value shared by more than ``cell`` fingerprints is split into chunks, and
each pair of chunks is a unit of work of its own: every pair is still compared,
and no task holds more than two chunks at a time. Of the links found, a unit
passes on only as many as keep its groups connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachlens.llm.batches import as_bytes, slices
from reachlens.llm.graph import components
from reachlens.llm.session import cut_lineage

SEED = 42
#: Reference fingerprints: as many random 64-bit numbers.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text: words split at ASCII white space, A-Z in lower
    case, XXH64 of each run of ``shingle`` words; a bit is set if it is in over half."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    parts = map(joined.__getitem__, map(slice, starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), "<u8", len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(text, shingle) for text in as_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits long")


def roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For the links a[i]-b[i] among ``size`` nodes: the smallest node each is connected to."""
    top = np.arange(size)
    while True:
        low, high = np.minimum(top[a], top[b]), np.maximum(top[a], top[b])
        if (low == high).all():
            return top
        np.minimum.at(top, high, low)
        while (top[top] != top).any():
            top = top[top]


def linked(cells: np.ndarray, chunks: np.ndarray, bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (two columns of fingerprints) within cells, which must be contiguous.

    In a cell of two chunks only pairs across them are compared."""
    table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    mixed = np.zeros(len(bits), bool)
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(bits) else np.array([], int)
    if len(first):
        spread = np.maximum.reduceat(chunks, first) != np.minimum.reduceat(chunks, first)
        mixed = np.repeat(spread, np.diff(np.r_[first, len(bits)]))
    left, right, held = [], [], 0
    for lag in range(1, len(bits)):
        at = np.flatnonzero(cells[lag:] == cells[:-lag])
        if not len(at):
            break
        at = at[~mixed[at] | (chunks[at] != chunks[at + lag])]
        at = at[np.abs(table[at] - table[at + lag]).max(1, initial=0) <= max_bits]
        at = at[np.bitwise_count(bits[at] ^ bits[at + lag]) <= max_bits]
        left.append(at)
        right.append(at + lag)
        held += len(at)
        if held > 4 * len(bits) + 1_000_000:
            top = roots(np.concatenate(left), np.concatenate(right), len(bits))
            at = np.flatnonzero(top != np.arange(len(bits)))
            left, right, held = [at], [top[at]], 0
    if not left:
        return np.zeros((0, 2), np.uint64)
    top = roots(np.concatenate(left), np.concatenate(right), len(bits))
    at = np.flatnonzero(top != np.arange(len(bits)))
    return np.stack([bits[at], bits[top[at]]], 1)


def block_values(bits: Column, max_bits: int) -> Column:
    """Array of (block number, value of that block of bits)."""
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    return F.array(*(
        F.struct(F.lit(i).alias("block"),
                 F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))))


def fingerprint_links(distinct: DataFrame, max_bits: int, cell: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints in ``distinct.bits`` within ``max_bits``."""
    if not 1 <= max_bits < 32:
        raise ValueError("max_bits must be from 1 to 31")
    keyed = distinct.select("bits", F.inline(block_values(F.col("bits"), max_bits)))
    large = (keyed.groupBy("block", "value").agg(F.ceil(F.count("*") / cell).cast("int").alias("parts"))
             .where("parts > 1"))
    chunk = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    units = (keyed.join(large, ["block", "value"], "left").fillna(1, ["parts"])
             .withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("bits", "chunk", F.xxhash64("block", "value", F.least("chunk", "other"),
                                                 F.greatest("chunk", "other")).alias("unit")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for last, batch in _with_last(batches):
            columns = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)] if batch else rest
            cells = columns[0]
            # the last unit may go on in the next batch
            end = len(cells) if last else int(np.searchsorted(cells, cells[-1]))
            rest = [c[end:] for c in columns]
            found = linked(cells[:end], columns[1][:end], columns[2][:end].view(np.uint64), max_bits).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return (units.select("unit", F.col("chunk").cast("long"), "bits").repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(link, "a long, b long"))


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    """Batches that have rows, then (True, None)."""
    for batch in batches:
        if batch.num_rows:
            yield False, batch
    yield True, None


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are linked;
    component_id is the smallest doc_id that links lead to, the document's own
    included. Texts without words, null ones too, have fingerprint zero and are
    linked like any other. Texts with fewer words than ``shingle`` have one
    shingle of all their words. Repeated rows give repeated results; rows without
    a doc_id take part, and a group of such rows alone has a null component_id.
    """
    marked = cut_lineage(fingerprints(docs, shingle))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = components(fingerprint_links(distinct, max_bits)).toDF("bits", "component")
    first = distinct.join(groups, "bits")
    smallest = first.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = first.join(smallest, "component").select("bits", "smallest")
    # stored, so that both sides of the join below are shuffled for it and Spark can split a fingerprint of many copies
    labels = cut_lineage(distinct.join(moved, "bits", "left")
                         .select("bits", F.coalesce("smallest", "first").alias("component_id")))
    return marked.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate group of a smaller
    doc_id. Rows that repeat a doc_id stay or go together; rows without one stay."""
    later = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
