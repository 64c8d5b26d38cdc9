"""Token counts without token ids.

A byte-level BPE tokenizer never merges across the start of a white-space run,
so a text's count is the sum over its pre-tokens (a run of white space and the
word after it). Every distinct pre-token of the corpus is encoded once; the
pre-token frequencies of each document are then joined to those numbers of
pieces and added up. No list of ids is ever built for a document.

Common pre-tokens are sent to all tasks, so no join key is hot and most
frequencies never travel. They are the short ones that make up at least a given
share of all pre-tokens, so there can't be more than one divided by that share.
The others are joined through a shuffle.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import as_text, slices
from reachlens.llm.session import cut_lineage

#: Unicode white space, as the tokenizer's pattern sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PRE_TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Characters of text whose pre-tokens a task adds up before it passes them on.
ADDED_UP = 32_000_000
#: Bytes of the longest pre-token that is sent to all tasks.
SHORT = 32


@lru_cache(maxsize=1)
def worker_tokenizer(spec: str):
    """The tokenizer of a Python worker, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_pieces(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every distinct pre-token of ``text``, how often it occurs (n) and its number of pieces."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = texts.sparkSession.sparkContext.broadcast(file.read())

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, chars = Counter(), 0
        for batch in slices(batches):
            for text in as_text(batch["text"]):
                found.update(PRE_TOKEN.findall(text))
                chars += len(text)
            if chars > ADDED_UP:
                yield pa.RecordBatch.from_pydict({"pre_token": list(found), "n": list(found.values())})
                found, chars = Counter(), 0
        if found:
            yield pa.RecordBatch.from_pydict({"pre_token": list(found), "n": list(found.values())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(spec.value)
        for batch in slices(batches, "pre_token"):
            encoded = tokenizer.encode_batch_fast(as_text(batch["pre_token"]), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["pre_token"], batch["n"], pa.array(map(len, encoded), pa.int64())],
                                             ["pre_token", "n", "pieces"])

    distinct = (texts.select("text").mapInArrow(occurrences, "pre_token string, n long")
                .groupBy("pre_token").agg(F.sum("n").alias("n")))
    return distinct.mapInArrow(encode, "pre_token string, n long, pieces long")


def frequencies(texts: DataFrame, common: dict[str, int]) -> DataFrame:
    """Per document (doc_id, text_hash) its pre-tokens outside ``common`` with their frequencies n.

    One more row has the pieces of those in ``common`` (known) and n = 0; its pre_token is only
    there to spread these rows."""
    pieces = texts.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = pieces.value
        for batch in slices(batches):
            rows, words, numbers, known = [], [], [], []
            for row, (text, text_hash) in enumerate(zip(as_text(batch["text"]), batch["text_hash"].to_pylist())):
                found = Counter(PRE_TOKEN.findall(text))
                rare = [word for word in found if word not in common]
                rows += [row] * (len(rare) + 1)
                words += [*rare, str(text_hash)]
                numbers += [*map(found.pop, rare), 0]
                known += [0] * len(rare)
                known.append(sum(common[word] * n for word, n in found.items()))
            document = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(document), batch["text_hash"].take(document), pa.array(words, pa.string()),
                 pa.array(numbers, pa.int64()), pa.array(known, pa.int64())],
                ["doc_id", "text_hash", "pre_token", "n", "known"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "text_hash").mapInArrow(
        count, f"doc_id {kind}, text_hash long, pre_token string, n long, known long")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, common: float = 5e-7) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether n_tokens exceeds ``limit``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer; no begin,
    end or other special token is added. A null or empty text has 0 bytes and 0
    tokens; repeated rows give repeated results; rows without a doc_id are told
    apart by their text; columns other than ``doc_id`` and ``text`` are ignored.
    ``common`` is the share of all pre-tokens from which on one is sent to all
    tasks; results don't depend on it.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    vocabulary = cut_lineage(count_pieces(texts, tokenizer_file))
    all_n = vocabulary.agg(F.sum("n")).first()[0] or 0
    top = vocabulary.where((F.octet_length("pre_token") <= SHORT) & (F.col("n") >= common * all_n))
    found = frequencies(texts, {row.pre_token: row.pieces for row in top.select("pre_token", "pieces").collect()})
    # Copies of a row add up to a multiple of its count.
    totals = (found.join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
              .groupBy(F.col("doc_id").alias("counted_id"), F.col("text_hash").alias("counted_hash"))
              .agg(F.sum(F.col("known") + F.col("n") * F.coalesce("pieces", F.lit(0))).alias("pieces"),
                   F.count_if(F.col("n") == 0).alias("copies")))
    rows = texts.select("doc_id", "text_hash", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    same = F.col("doc_id").eqNullSafe(F.col("counted_id")) & (F.col("text_hash") == F.col("counted_hash"))
    counted = rows.join(totals, same).select("doc_id", "n_bytes", F.expr("pieces div copies").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
