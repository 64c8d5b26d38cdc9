"""Encoding whole texts to BPE ids, and decoding them again.

Texts of ordinary length are encoded word by word: the tokenizer drops white
space, so no token crosses it, and each distinct word is encoded once, many in
one call and without the marks behind it where the tokenizer allows. A long
text is cut into pieces wherever the length says, also inside a word; tasks
encode the pieces in parallel, and neighbours are joined pairwise up a tree.
At each join a window around the cut is encoded again and grows until its
tokens agree with those of both sides; only the tokens between the two places
of agreement are replaced.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import as_text, slices

#: So many equal tokens in a row count as agreement.
AGREE = 4
#: Marks that often end a word.
MARKS = ".,;:!?)"
#: What the last token of a word ends with.
END = "</w>"
#: A tokenizer whose words are found by a pattern with this end keeps marks apart from letters and digits.
MARKS_APART = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Tokens(NamedTuple):
    """Ids with the places in the text that they come from."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, start: int, end: int | None = None) -> Tokens:
        return Tokens(*(column[start:end] for column in self))


class Encoder:
    """A tokenizer with the words it has met (``most`` at a time)."""

    def __init__(self, spec: str, most: int = 150_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        self.plain = parts["decoder"] is None
        self.apart = self.plain and marks_apart(parts)
        self.most, self.words = most, {"": (b"", "")}

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def found(self, rows: list[list[str]]) -> Iterator[tuple[list[str], bytes, str]]:
        """Each row of words with the ids of all of them and the text that these decode to."""
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            ids = [found.ids for found in self.tokenizer.encode_batch_fast(
                [" ".join(row) for row in part], add_special_tokens=False)]
            texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            yield from zip(part, [struct.pack(f"<{len(one)}I", *one) for one in ids], texts)

    def learn(self, words: set[str]) -> None:
        if len(self.words) > self.most:
            self.words = {"": (b"", "")}
        new = {word for word in words if word not in self.words}
        # words are met with many marks behind them, so both are encoded by themselves
        ends = {word: (start, word[len(start):]) for word in new
                if self.apart and word[-1] in MARKS and (start := word.rstrip(MARKS))[-1:].isalnum()}
        new = [word for word in new.difference(ends).union(*ends.values()) if word not in self.words]
        plain = [word for word in new if word.isalpha()] if self.apart else []
        rows = [plain[at:at + 64] for at in range(0, len(plain), 64)]
        alone = [word for word in new if not word.isalpha()] if self.apart else new
        for row, ids, text in self.found(rows):
            # the last token of each word tells where it ends, unless lower case splits one
            texts = text.removesuffix(END).split(END + " ")
            if len(texts) != len(row):
                alone += row
                continue
            at = 0
            for word, one in zip(row, texts):
                start, at = at, at + 4 * (one.count(" ") + 1)
                self.words[word] = ids[start:at], one + END
        self.words.update((word, (ids, text)) for (word,), ids, text in self.found([[word] for word in alone]))
        for word, (start, marks) in ends.items():
            known = self.words[start], self.words[marks]
            self.words[word] = known[0][0] + known[1][0], " ".join([text for ids, text in known if ids])

    def digests(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """(number of ids, digest of the ids, digest of the decoded text) of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split))
        out = []
        for words in split:
            known = [self.words[word] for word in words]
            ids = b"".join([ids for ids, _ in known])
            if self.plain:  # without a decoder, decoded tokens are joined by spaces
                text = " ".join([text for ids, text in known if ids])
            else:
                text = self.decode(np.frombuffer(ids, "<u4").tolist())
            out.append(digest(ids, text))
        return out

    def encode(self, text: str, start: int = 0, end: int | None = None) -> Tokens:
        """Tokens of a stretch of the text, with places counted in the whole text."""
        found = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2) + start
        return Tokens(np.array(found.ids, np.int64), places[:, 0], places[:, 1])

    def join(self, text: str, start: int, cut: int, end: int, left: Tokens, right: Tokens,
             reach: int = 64) -> Tokens:
        """Tokens of text[start:end] from those of text[start:cut] and text[cut:end]."""
        while True:
            low, high = max(start, cut - reach), min(end, cut + reach)
            window = self.encode(text, low, high)
            head = (0, 0) if low == start else meeting(left, window, cut)
            tail = (len(right.ids), len(window.ids)) if high == end else meeting(
                backwards(right), backwards(window), -cut)
            if tail and high != end:
                tail = len(right.ids) - tail[0], len(window.ids) - tail[1]
            if head and tail and head[1] <= tail[1]:
                parts = left.part(0, head[0]), window.part(head[1], tail[1]), right.part(tail[0])
                return Tokens(*(np.concatenate(columns) for columns in zip(*parts)))
            reach *= 2

    def tree(self, text: str, pieces: list[Tokens], cuts: list[int]) -> Tokens:
        """Join neighbouring pieces pairwise until one is left; piece i is text[cuts[i]:cuts[i + 1]]."""
        while len(pieces) > 1:
            joined = [self.join(text, cuts[i], cuts[i + 1], cuts[i + 2], pieces[i], pieces[i + 1])
                      for i in range(0, len(pieces) - 1, 2)]
            pieces = joined + pieces[2 * len(joined):]
            cuts = cuts[::2] if len(cuts) % 2 else cuts[::2] + cuts[-1:]
        return pieces[0]


def marks_apart(parts: dict) -> bool:
    """Whether a word gets the same tokens with and without marks behind it, and ``END`` tells where it ends."""
    changes, split = ((step or {}).get(name, [step or {}]) for step, name in (
        (parts["normalizer"], "normalizers"), (parts["pre_tokenizer"], "pretokenizers")))
    split = split[0]
    return (all(one.get("type") in (None, "NFC", "Lowercase") or one.get("pattern") == {"Regex": r"\s+"} for one in changes)
            and split.get("type") == "Split" and split["pattern"].get("Regex", "").endswith(MARKS_APART)
            and split["behavior"] == "Removed" and split["invert"] and parts["model"].get("end_of_word_suffix") == END
            and not any(set(MARKS).intersection(token["content"]) for token in parts["added_tokens"]))


@lru_cache(maxsize=1)
def worker_encoder(spec: str) -> Encoder:
    """The encoder of a Python worker, kept from task to task."""
    return Encoder(spec)


def backwards(tokens: Tokens) -> Tokens:
    """The same tokens read from the end of the text to its start."""
    return Tokens(tokens.ids[::-1], -tokens.ends[::-1], -tokens.starts[::-1])


def meeting(side: Tokens, window: Tokens, cut: int) -> tuple[int, int] | None:
    """Indexes, in both, of the first AGREE equal tokens in a row that end before the cut."""
    for at in range(1, len(window.ids) - AGREE + 1):
        if window.ends[at + AGREE - 1] >= cut:
            return None
        if window.starts[at] < window.ends[at - 1]:
            continue  # inside a character that takes several tokens
        other = int(np.searchsorted(side.starts, window.starts[at]))
        if len(side.ids) >= other + AGREE and (other == 0 or side.ends[other - 1] <= side.starts[other]) and all(
                np.array_equal(a[other:other + AGREE], b[at:at + AGREE]) for a, b in zip(side, window)):
            return other, at
    return None


def digest(ids: bytes, text: str) -> tuple[int, str, str]:
    return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode("utf-8")).hexdigest())


def encode_documents(docs: DataFrame, tokenizer_file: str, piece_chars: int = 65_536) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).

    ``tokenizer_file`` is the JSON file of a BPE tokenizer that drops white
    space. Texts longer than ``piece_chars`` characters are encoded in pieces
    of that length by separate tasks and joined as the module describes. A null
    text counts as empty and has no tokens; repeated rows give repeated
    results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        for batch in slices(batches):
            counts, ids, texts = zip(*encoder.digests(as_text(batch["text"])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids), pa.array(texts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(spec.value)
        for frame in frames:
            found = [encoder.encode(text) for text in frame["text"]]
            yield frame.assign(**{name: [column.astype("<i8").tobytes() for column in columns]
                                  for name, columns in zip(Tokens._fields, zip(*found))})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        encoder, frame = worker_encoder(spec.value), frame.sort_values("piece")
        cuts = [0, *np.cumsum(frame["text"].str.len()).tolist()]
        parts = [Tokens(*(np.frombuffer(row[name], "<i8") + (start if name != "ids" else 0)
                          for name in Tokens._fields))
                 for start, (_, row) in zip(cuts, frame.iterrows())]
        ids = encoder.tree("".join(frame["text"]), parts, cuts).ids
        counts = digest(ids.astype("<u4").tobytes(), encoder.decode(ids.tolist()))
        first = frame.iloc[:1]
        return pd.DataFrame({"doc_id": first["doc_id"], "copies": first["copies"],
                             "n_tokens": counts[0], "ids_sha256": counts[1], "decoded_sha256": counts[2]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.char_length("text") <= piece_chars).mapInArrow(whole, result)
    cut = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / piece_chars).cast("int"))
    long = (texts.where(F.char_length("text") > piece_chars)
            .groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
            .select("doc_id", "copies", F.sha2("text", 256).alias("key"), "text", F.explode(cut).alias("piece"))
            .withColumn("text", F.substring("text", F.col("piece") * piece_chars + 1, F.lit(piece_chars)))
            .repartition("key", "piece")
            .mapInPandas(pieces, f"doc_id {kind}, copies long, key string, text string, piece int, "
                                 "ids binary, starts binary, ends binary")
            .groupBy("doc_id", "key")
            .applyInPandas(joined, result + ", copies long"))
    again = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return short.unionByName(long.withColumn("copy", again).drop("copies", "copy"))
