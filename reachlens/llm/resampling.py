"""Drawing documents that resemble a target corpus, by importance resampling.

Runs of words are hashed into buckets. What a bucket adds to a document's weight is the
logarithm of its share in the target against its share in the documents; these gains are
an array that scores whole batches of words. Adding Gumbel noise to the weights and
taking the largest sums draws documents without replacement, in proportion to their
weights.

The cut is found without sorting all documents: a quantile sketch proposes a bracket
around it, exact counts outside the bracket confirm that the cut lies within or widen
it, and only the rows in the bracket are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.batches import as_bytes, slices
from reachlens.llm.session import cut_lineage

#: ASCII letters in lower case, digits and bytes of other scripts stay; the rest separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                   for b in range(256))


def word_runs(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """Number of words, and every run of 1 to ``longest`` words joined by a blank."""
    words = text.translate(WORD_BYTES).split()
    found = list(words)
    for n in range(2, longest + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), found


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features of all texts in each bucket. Tasks send one number for each bucket that they met."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in as_bytes(batch["text"]):
                found = word_runs(text, longest)[1]
                total += np.bincount(np.fromiter(map(crc32, found), np.int64, len(found)) % buckets, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths that a feature of each bucket adds to a document's weight."""
    sizes = [float(counts.sum() + len(counts)) for counts in (documents, target)]
    return np.array([math.floor(1000 * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1])))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of Gumbel noise, the same each time for the same document."""
    drawn = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = [word_runs(text, longest) for text in as_bytes(batch["text"])]
            weights = [int(gain[np.fromiter(map(crc32, found), np.int64, len(found)) % len(gain)].sum()) for _, found in runs]
            scores = [weight + noise(seed, i) for weight, i in zip(weights, batch["doc_id"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, ([n for n, _ in runs], [len(found) for _, found in runs], weights, scores))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_words long, n_features long, weight long, score long")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by falling score and rising doc_id.

    Ranges of the order are sorted side by side; the sizes of earlier ranges, one number
    each, are added to the places within."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = cut_lineage(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (parts.withColumn("rank", place).join(F.broadcast(sizes.select("part", earlier.alias("earlier"))), "part")
            .withColumn("rank", F.col("rank") + F.col("earlier")).drop("part", "earlier"))


def cutoff(pool: DataFrame, size: int, drawn: int) -> tuple[int, int]:
    """Score and doc_id of the last of the ``drawn`` best rows among the ``size`` rows of ``pool``."""
    margin = 0.002
    while True:
        shares = [max(0.0, 1 - drawn / size - margin), min(1.0, 1 - drawn / size + margin)]
        low, high = pool.agg(F.percentile_approx("score", shares, 10_000)).first()[0]
        above, below = pool.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") < low)).first()
        if above < drawn <= size - below:
            inside = ranked(pool.where(F.col("score").between(low, high)).select("score", "doc_id"))
            return tuple(inside.where(F.col("rank") == drawn - above).select("score", "doc_id").first())
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; the drawn ones have a rank.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down,
    those of highest score, ties to the smaller doc_id. Features are runs of 1 to
    ``longest`` words. Weight and score are thousandths.

    Null and empty texts have no features and weight 0. Rows without a doc_id are scored
    but never drawn or counted for the draw. Rows that repeat a doc_id and text count each
    and share a score. Other columns are ignored; an empty table gives no rows, an empty
    target leaves the draw to the documents' rare words and noise.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    rows = cut_lineage(scored(docs, gain, longest, seed))
    eligible = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    size = rows.where(eligible).count()
    drawn = percent * size // 100
    rows = rows.withColumn("eligible", eligible)
    if drawn:
        score, doc_id = cutoff(rows.where("eligible"), size, drawn)
        best = F.col("eligible") & ((F.col("score") > score) | (F.col("score") == score) & (F.col("doc_id") <= doc_id))
        # rows that repeat the last one can be more than are drawn
        first = ranked(rows.where(best)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        rows = first.unionByName(rows.where(~best).withColumn("rank", F.lit(None).cast("long")))
    else:
        rows = rows.withColumn("rank", F.lit(None).cast("long"))
    return rows.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
