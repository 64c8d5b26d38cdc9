"""How the vocabulary of each source differs from other sources and from its whole language.

Inside a task, terms are counted without a dictionary of strings. A term of up to 8
bytes becomes one 64-bit word, one of up to 16 bytes two; both are sorted by radix and
equal neighbours counted as runs. Longer terms go to buckets by length, whose bytes are
sorted. Spark adds up the counts. Shares are whole numbers (parts of a thousand
million), so results are exact and don't depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.batches import as_bytes, as_text, slices
from reachlens.llm.session import cut_lineage

#: What each byte becomes: ASCII letters lower-case ones, bytes of other scripts stay, the rest ends a term.
LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0
                    for b in range(256)], np.uint8)
#: Masks that keep the first 0 to 8 bytes of a big-endian word.
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)
#: Shares that are compared at a time.
CELLS = 4_000_000


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Order that sorts by several columns of 64-bit words, the first one deciding; equal ones
    keep their places. Each pass sorts by 16 bits, for which numpy counts instead of comparing."""
    order = np.arange(len(words[0]))
    for column in reversed(words):
        for shift in range(0, 64, 16):
            digits = (column >> np.uint64(shift)).astype(np.uint16)
            if len(digits) and (digits != digits[0]).any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def runs(changed: np.ndarray, group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """For terms in sorted order (``changed``: unlike the one before): first place, occurrences
    and documents of each run of one term in one group."""
    new_group = changed | np.r_[True, group[1:] != group[:-1]]
    new_doc = new_group | np.r_[True, doc[1:] != doc[:-1]]
    first = np.flatnonzero(new_group)
    return first, np.diff(np.r_[first, len(doc)]), np.add.reduceat(new_doc, first, dtype=np.int64)


def counted(texts: list[bytes], group: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, occurrences, documents) of texts that are ordered by group."""
    text = LETTERS[np.frombuffer(b"\0".join([b"", *texts, bytes(16)]), np.uint8)]
    edges = np.flatnonzero((text[1:] != 0) != (text[:-1] != 0)) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts)
    # the eight bytes from any place on, as one number
    words = np.ndarray(len(text) - 7, ">u8", text, strides=(1,))
    size = np.minimum((lengths - 1) // 8, 2)
    for extra in (0, 1):
        at = np.flatnonzero(size == extra)
        if len(at):
            last = words[starts[at] + 8 * extra].astype(np.uint64) & FIRST_BYTES[lengths[at] - 8 * extra]
            packed = [last] if extra == 0 else [words[starts[at]].astype(np.uint64), last]
            order = radix_order(packed)
            packed = np.stack([column[order] for column in packed], 1)
            changed = np.r_[True, (packed[1:] != packed[:-1]).any(1)]
            docs = doc[at][order]
            first, n, n_docs = runs(changed, group[docs], docs)
            yield packed[first].astype(">u8").view(f"S{8 * (extra + 1)}")[:, 0].tolist(), group[docs[first]], n, n_docs
    long = np.flatnonzero(size == 2)
    bucket = np.frexp(lengths[long])[1]
    whole = text.tobytes()
    for length in np.unique(bucket):
        at = long[bucket == length]
        terms = [whole[s:s + n] for s, n in zip(starts[at].tolist(), lengths[at].tolist())]
        order = sorted(range(len(terms)), key=terms.__getitem__)
        terms = [terms[i] for i in order]
        docs = doc[at][order]
        first, n, n_docs = runs(np.array([True, *map(bytes.__ne__, terms[1:], terms[:-1])]), group[docs], docs)
        yield [terms[i] for i in first], group[docs[first]], n, n_docs


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, term, n, docs, sources): occurrences and documents of every term in a language,
    and its occurrences in each source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, chars=16_000_000):
            names = list(zip(as_text(batch["lang"]), as_text(batch["source"])))
            groups = sorted(set(names))
            number = {name: i for i, name in enumerate(groups)}
            group = np.array([number[name] for name in names])
            order = np.argsort(group, kind="stable")
            texts = as_bytes(batch["text"])
            langs, sources = (pa.array(side, pa.string()) for side in zip(*groups))
            for terms, of, n, n_docs in counted([texts[i] for i in order], group[order]):
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(of)), sources.take(pa.array(of)), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array(n), pa.array(n_docs)], ["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, n long, docs long")
    return (found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct("source", "n")).alias("sources")))


def shares(n: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """Smoothed shares as parts of a thousand million, rounded down after adding one part.

    Divided three digits at a time, which is exact for totals of up to 9e15."""
    rest, parts = n + 2, 0
    for _ in range(3):
        rest = rest * 1000
        parts = parts * 1000 + rest // (total + 2 * terms)
        rest = rest % (total + 2 * terms)
    return parts + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, part, item, value): partial sums of the distances of all pairs of a
    language's sources, and every term that a source uses more than its language does.

    Each task gets the total of every source: one number for each, so far fewer than the
    result has rows, of which there is one for every pair of sources."""
    totals: dict = {}
    for row in sources.where("terms > 0").orderBy("lang", "source").collect():
        totals.setdefault(row.lang, (row.terms, row.total_lang, {}))[2][row.source] = row.total
    held = kept.sparkSession.sparkContext.broadcast(totals)

    def rows(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        same = [pa.repeat(pa.scalar(name), len(value)) for name in (lang, part)]
        return pa.RecordBatch.from_arrays([same[0], source, same[1], item, pa.array(value)],
                                          ["lang", "source", "part", "item", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(total), len(total)), np.int64) for lang, (_, _, total) in held.value.items()}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                terms, total_lang, found = held.value[lang]
                names, total = pa.array(found, pa.string()), np.array(list(found.values()), np.int64)
                of_lang = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, CELLS // len(total))
                for part in (of_lang.slice(at, step) for at in range(0, len(of_lang), step)):
                    row = pc.list_parent_indices(part["sources"]).to_numpy()
                    source, n = pc.list_flatten(part["sources"]).flatten()
                    column = pc.index_in(source, names).to_numpy()
                    p = shares(n.to_numpy(), total[column], terms)
                    table = np.tile(shares(np.zeros(len(total), np.int64), total, terms), (len(part), 1))
                    table[row, column] = p
                    for i in range(len(total)):
                        sums[lang][i, i + 1:] += distances(table[:, i:i + 1], table[:, i + 1:]).sum(0)
                    q = shares(part["n"].to_numpy(), total_lang, terms)[row]
                    more = np.flatnonzero(p > q)
                    yield rows(lang, source.take(pa.array(more)), "term", part["term"].take(pa.array(row[more])),
                               distances(p[more], q[more]))
        for lang, total in sums.items():
            names = pa.array(held.value[lang][2], pa.string())
            for i, row in enumerate(total + total.T):
                yield rows(lang, pa.repeat(names[i], len(names)), "pair", names, row)

    return kept.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source's vocabulary is from others: lang, source, part, item, value and rank.

    A term is a run of ASCII letters (lower-cased) and characters beyond ASCII; those in at
    least ``min_docs`` documents of a language are compared. Rows of part ``pair`` hold the
    distance from the source to each other source (``item``) of its language, those of part
    ``term`` the ``top`` terms that the source uses more than its language does. Ranks count
    from the largest value, ties in the order of the items' bytes.

    Null text, language and source count as empty; documents without terms still make a
    source; every row counts as a document, repeated ones too. Other columns are ignored,
    an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    kept = cut_lineage(term_counts(docs).where(F.col("docs") >= min_docs))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total_lang"))
    sums = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = cut_lineage(docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
                          .join(terms, "lang", "left").fillna(0))

    found = cut_lineage(compared(kept, sources))
    values = found.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(values, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(
        found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top))
