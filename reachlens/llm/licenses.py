"""Licence scans by ordered signature rules.

``license_rules.txt`` lists the rules: a label, a keyword and a pattern. Texts that no
pattern can match are set aside first. The others are searched for the keywords and for
the fixed words of the patterns, and only the patterns of those they hold run.
For that search, whatever separates words counts as one blank, as in the patterns: a
keyword may be wrapped, or have a comment mark within.
Each match is a detection, a stretch of the text. Where detections overlap, that
of the earlier rule stays; one that lies within another of a later rule with a
larger stretch gives way to it only if both name the same family, so a version
found inside a full licence name isn't counted twice.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reachlens.llm.batches import as_bytes, slices

#: Bytes that belong to words of a lower-case text: digits, letters and all beyond ASCII.
WORD_BYTE = np.array([chr(b).isdigit() or 97 <= b <= 122 or b >= 128 for b in range(128)] + [True] * 128)
OTHER = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]"
NOT_AFTER_WORD, NOT_BEFORE_WORD = rb"(?<![0-9a-z\x80-\xff])", rb"(?![0-9a-z\x80-\xff])"
BLANKED = bytes(b if word else 32 for b, word in enumerate(WORD_BYTE))
SHAPE = bytes(ord("w" if word else " ") for word in WORD_BYTE)
#: Phrases that are counted wherever their words stand in a row, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: What ``scan`` gives for a text without licences.
NOTHING = (0, None, None, "", "", 0.0)


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    fixed: bytes


class Detection(NamedTuple):
    start: int
    end: int
    rule: int
    label: str


def single_blanks(text: bytes) -> bytes:
    """The words of a lower-case text with one blank between them."""
    return b" ".join(text.translate(BLANKED).split())


def compiled(pattern: str) -> re.Pattern:
    """A pattern over UTF-8 bytes in which blanks stand for runs between words."""
    body = pattern.encode().replace(b" ?", OTHER + b"*").replace(b" ", OTHER + b"+")
    return re.compile(NOT_AFTER_WORD + b"(?:" + body + b")" + NOT_BEFORE_WORD)


def fixed_words(pattern: str) -> bytes:
    """The longest part of a pattern that stands in every match, whichever options it takes."""
    options = 1
    while options:  # from the inner brackets to the outer ones
        pattern, options = re.subn(r"\([^()]*\)|\[[^]]*\]", "|", pattern)
    return max((part.strip() for part in re.split(r".(?:[?*+]|\{.*?\})|\|", pattern)), key=len).encode()


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    lines = (files("reachlens.llm") / "license_rules.txt").read_text("utf-8").splitlines()
    split = [[part.strip() for part in line.split("|", 2)] for line in lines if line and line[0] != "#"]
    return [Rule(label, single_blanks(keyword.encode()), compiled(pattern), fixed_words(pattern))
            for label, keyword, pattern in split]


@lru_cache(maxsize=1)
def by_keyword() -> dict[bytes, list[int]]:
    found: dict[bytes, list[int]] = {}
    for number, rule in enumerate(rules()):
        found.setdefault(rule.keyword, []).append(number)
    return found


@lru_cache(maxsize=1)
def phrases() -> list[tuple[bytes, re.Pattern, str]]:
    return [(phrase.encode(), compiled(phrase), label) for phrase, label in PHRASES.items()]


@lru_cache(maxsize=1)
def any_pattern() -> str:
    """One pattern for Arrow's matcher that every text with a base phrase or a match of a rule meets.

    That matcher looks for all of them at once, but can't look around a match and is slow at counting, so gaps
    within a match may be longer here.
    """
    patterns = [*(rule.pattern for rule in rules()), *(pattern for _, pattern, _ in phrases())]
    inner = b"|".join(one.pattern.removeprefix(NOT_AFTER_WORD).removesuffix(NOT_BEFORE_WORD) for one in patterns)
    return re.sub(r"\{0,\d+\}", "*", (b"(?:^|" + OTHER + b")(?:" + inner + b")(?:$|" + OTHER + b")").decode())


def may_hold_licenses(texts: list[bytes]) -> list[bool]:
    """Whether ``scan`` can find anything in each lower-case text, told much faster than by scanning it."""
    return pc.match_substring_regex(pa.array(texts, pa.binary()), any_pattern()).to_pylist()


def family(found: Detection) -> str:
    """The label without its version."""
    return re.split(r"-\d", found.label)[0]


def outermost(found: list[Detection]) -> set[Detection]:
    """Detections that no longer one of their family contains."""
    kept, reach = set(), {}
    for _, same in groupby(sorted(found), key=lambda one: one.start):
        # what starts here, the longest of each family first
        longest: dict[str, int] = {}
        for one in sorted(same, key=lambda one: -one.end):
            name = family(one)
            if one.end == longest.setdefault(name, one.end) and one.end > reach.get(name, -1):
                kept.add(one)
        reach |= {name: max(end, reach.get(name, -1)) for name, end in longest.items()}
    return kept


def detections(text: bytes) -> list[Detection]:
    """Detections that stay, in order of the text (lower-case UTF-8)."""
    words = single_blanks(text)
    numbers = sorted(n for keyword, own in by_keyword().items() if keyword in words
                     for n in own if rules()[n].fixed in words)
    found = [Detection(*match.span(), n, rules()[n].label) for n in numbers for match in rules()[n].pattern.finditer(text)]
    whole = outermost(found)
    kept: list[Detection] = []  # without overlaps, so only the neighbours can stand in the way
    for one in found:  # in order of the rules
        at = bisect(kept, one)
        if one in whole and (at == 0 or kept[at - 1].end <= one.start) and (at == len(kept) or one.end <= kept[at].start):
            kept.insert(at, one)
    return kept


def scan(text: bytes, n_words: int) -> tuple:
    """(n_base, first_word, last_word, base_labels, labels, score) of a lower-case text."""
    words = single_blanks(text)
    places = sorted((match.start(), label) for phrase, pattern, label in phrases() if phrase in words
                    for match in pattern.finditer(text))
    found = detections(text)
    if not places and not found:
        return NOTHING
    word = WORD_BYTE[np.frombuffer(text, np.uint8)]
    starts = np.flatnonzero(word & ~np.r_[False, word[:-1]])
    base = {label for _, label in places}
    covered = sum(np.searchsorted(starts, d.end) - np.searchsorted(starts, d.start) for d in found)
    first, last = ([int(np.searchsorted(starts, places[i][0])) for i in (0, -1)] if places else (None, None))
    return (len(places), first, last, ",".join(sorted(base)), ",".join(sorted(base | {d.label for d in found})),
            float(covered) / max(1, n_words))


def word_counts(texts: list[bytes]) -> list[int]:
    """Words of each lower-case text."""
    return [(b" " + text).translate(SHAPE).count(b" w") for text in texts]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels and score.

    A-Z count as lower case; words are runs of digits, letters and characters
    beyond ASCII. n_base counts the places of the base phrases, first_word and
    last_word are the smallest and largest word number at which one starts (null
    without any). ``labels`` adds those of the signature rules. ``score`` is the
    share of the words that lie in detections. A null text counts as empty and has
    no labels and score 0; repeated rows give repeated results.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.lower() for text in as_bytes(batch["text"])]
            counts = word_counts(texts)
            columns = zip(*(scan(text, n) if held else NOTHING
                            for text, n, held in zip(texts, counts, may_hold_licenses(texts))))
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
