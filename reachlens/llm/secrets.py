"""Credentials in texts, told from widely copied examples by who owns the copies.

Patterns find candidates. Only their hashes leave a text: for each, the distinct owners
and repositories that hold it are counted over the whole corpus. An example from a manual
turns up with many owners; a live credential stays with one. Strings that merely look
random are reported only if one owner alone has them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.batches import as_text, slices
from reachlens.llm.session import cut_lineage

#: Kinds of spans in the order in which they are listed; the first three are always reported.
KINDS = ("assign", "access", "hex", "key", "random")
BASE = KINDS[:3]
NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = "[A-Za-z0-9+/_.=-]"
ASSIGN = re.compile(f"{NAME}({VALUE}+)", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
RANDOM = re.compile("[A-Za-z0-9+/_-]{20,}")
#: Public formats of credentials; repeats are bounded so that the time grows with the text alone.
KEY = re.compile("|".join((
    "gh[opsur]_[A-Za-z0-9]{36,255}",  # GitHub
    "glpat-[A-Za-z0-9_-]{20,255}",  # GitLab
    "xox[abeoprs]-[A-Za-z0-9-]{10,255}",  # Slack
    "AIza[A-Za-z0-9_-]{35}",  # Google
    "[rs]k_live_[A-Za-z0-9]{16,255}",  # Stripe
    "npm_[A-Za-z0-9]{36}",  # npm
    r"eyJ[A-Za-z0-9_-]{10,2000}\.eyJ[A-Za-z0-9_-]{10,2000}\.[A-Za-z0-9_-]{10,2000}",  # JSON web token
    r"-----BEGIN (?:[A-Z]{2,9} ){0,2}PRIVATE KEY-----[A-Za-z0-9+/=\s]+",  # PEM
    r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@")))  # password in an address
#: Parts of values that people put where a credential belongs.
PLACEHOLDER = re.compile("example|sample|dummy|change|your|xxxx|1234567|abcdef|placeholder", re.I)
#: For each of KINDS, a pattern that every text with such a candidate meets, for Arrow's matcher. That one allows no
#: counts above 1000 and takes fewer characters for blanks: keys have no upper bounds here and need nothing behind.
HINTS = ("(?i)" + NAME + VALUE + "{12}", ACCESS.pattern, HEX.pattern,
         re.sub(r",\d+}", ",}", KEY.pattern).replace(r"\s]+", r"\s]*"), RANDOM.pattern)

SPAN = "struct<kind:int,start:long,end:long,secret:binary,looks_live:boolean>"


def looks_live(value: str) -> bool:
    """Whether a value has a digit, no placeholder and characters as mixed as random ones."""
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return bits >= 3 and any(c.isdigit() for c in value) and not PLACEHOLDER.search(value)


def possible_kinds(texts: pa.Array) -> list[tuple[bool | None, ...]]:
    """Whether each text can have candidates of each of KINDS, found much faster than the candidates."""
    return list(zip(*(pc.match_substring_regex(texts, hint).to_pylist() for hint in HINTS)))


def candidates(text: str, possible: Sequence[bool | None] = (True,) * len(KINDS)) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) in the order of the text; kind is a place in KINDS. Only possible kinds are searched."""
    # short values are set aside afterwards: what they cover can't start another match
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if possible[0] else []
    for kind, pattern in enumerate((ACCESS, HEX, KEY), 1):
        if possible[kind]:
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text)]
    found.sort()
    covered, at, end = [], 0, 0
    for m in RANDOM.finditer(text) if possible[4] else ():
        while at < len(found) and found[at][0] < m.end():
            end = max(end, found[at][2])
            at += 1
        if end <= m.start() and looks_live(m[0]):
            covered.append((m.start(), 4, m.end(), m[0]))
    return sorted(found + covered)


def listed(spans: list[tuple[int, int, int, str]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def found_spans(docs: DataFrame) -> DataFrame:
    """Per row of (row, doc_id, text, owner, repository): counts, digest and all candidates."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [candidates(*one) for one in zip(as_text(batch["text"]), possible_kinds(batch["text"]))]
            base = [[span for span in spans if span[1] < len(BASE)] for spans in found]
            counts = [pa.array([sum(span[1] == kind for span in spans) for spans in base], pa.int64())
                      for kind in range(len(BASE))]
            digests = pa.array([sha256(listed(spans).encode()).hexdigest() for spans in base], pa.string())
            spans = pa.array([[{"kind": kind, "start": start, "end": end, "secret": sha256(secret.encode()).digest(),
                                "looks_live": looks_live(secret)} for start, kind, end, secret in spans] for spans in found],
                             pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int64(), "end": pa.int64(),
                                                 "secret": pa.binary(), "looks_live": pa.bool_()})))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["owner"], batch["repository"], *counts, digests, spans],
                ["row", "doc_id", "owner", "repository", *(f"n_{kind}" for kind in BASE), "base_sha256", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"row long, doc_id {kind}, owner string, repository string, "
                                 f"n_assign long, n_access long, n_hex long, base_sha256 string, found array<{SPAN}>")


def scan_secrets(docs: DataFrame, owner: str | Column, repository: str | Column, max_repositories: int = 3) -> DataFrame:
    """Candidates of every document and whether they are live.

    Columns: doc_id; n_assign, n_access and n_hex; base_sha256, the digest of the spans of
    these three kinds; spans, which adds the credentials of other kinds that only one owner
    has; live_spans, those of all kinds that one owner alone has, in at most
    ``max_repositories`` repositories, and that look random; n_copied, the candidates that
    several owners have. Spans are written ``kind:start:end`` in characters, end exclusive.

    Null and empty texts have no spans. A missing owner or repository is one of its own.
    Repeated rows give repeated results and don't change who owns a secret; other columns
    are ignored, an empty table gives no rows.
    """
    rows = cut_lineage(found_spans(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text",
        F.coalesce(F.col(owner) if isinstance(owner, str) else owner, F.lit("")).cast("string").alias("owner"),
        F.coalesce(F.col(repository) if isinstance(repository, str) else repository, F.lit("")).cast("string")
        .alias("repository"))))
    spans = rows.select("row", "owner", "repository", F.inline("found"))
    # each step leaves one row for what it counts, so a secret with many copies stays small
    spread = (spans.select("secret", "owner", "repository").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    judged = (spans.drop("owner", "repository").join(spread, "secret").select(
        "row", (F.col("owners") > 1).alias("copied"), (F.col("kind") < len(BASE)).alias("base"),
        (F.col("looks_live") & (F.col("owners") == 1) & (F.col("repositories") <= max_repositories)).alias("live"),
        F.struct("start", "kind", F.concat_ws(":", name, "start", "end").alias("span")).alias("span")))

    def text(condition: Column) -> Column:
        """The spans that meet a condition, in order."""
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(condition, F.col("span")))),
                                        lambda one: one["span"]), ",")
    verdicts = judged.groupBy("row").agg(
        text(F.col("base") | ~F.col("copied")).alias("spans"), text(F.col("live")).alias("live_spans"),
        F.count_if("copied").alias("n_copied"))
    return rows.join(verdicts, "row", "left").select(
        "doc_id", *(f"n_{kind}" for kind in BASE), "base_sha256", F.coalesce("spans", F.lit("")).alias("spans"),
        F.coalesce("live_spans", F.lit("")).alias("live_spans"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))
