"""Quality rules learned as a decision list.

Every document gets a few statistics of its text. From labelled documents,
sequential covering learns rules that reject: a rule grows condition by condition
(a statistic at or above, or below, a threshold), each time taking the one that
gains most, is then pruned on documents that it did not grow from, and what it
covers is set aside before the next rule is learned. The list becomes one Spark
conditional expression that names the first rule to apply.

Learning only aggregates: each step counts labels per statistic and bin over all
labelled documents, and the driver sees a few hundred counts.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics that conditions may use.
STATISTICS = ["n_words", "mean_word", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
              "capital_share", "mark_share"]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold:.6g}"


Rule = list[Condition]


def covers(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule), F.lit(True))


def repeated_words(words: Column) -> Column:
    """Words that lie in runs of three words found twice or more in the same text."""
    last = F.size(words) - 3
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("place")))

    def places(run: Column) -> Column:
        twice = F.filter(F.transform(F.sequence(F.lit(0), last), lambda i: F.when(
            (F.get(run, i)["run"] == F.get(run, i - 1)["run"]) | (F.get(run, i)["run"] == F.get(run, i + 1)["run"]),
            F.get(run, i)["place"])), lambda place: place.isNotNull())
        return F.sort_array(twice)

    # a one-element array binds the sorted runs, so that they are computed once
    found = F.get(F.transform(F.array(F.sort_array(runs)), places), F.lit(0))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    total = F.aggregate(found, start, lambda sums, place: F.struct(
        (place + 3).alias("end"), (sums["words"] + place + 3 - F.greatest(sums["end"], place)).alias("words")),
        lambda sums: sums["words"])
    return F.when(F.size(words) < 4, 0).otherwise(total)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, statistics) of every text; a null text has no words."""
    words = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", BLANKS), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id", F.size("words").alias("n_words"), F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"), lines.alias("lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.array_distinct("words")).alias("distinct"),
        F.regexp_count("text", F.lit(r"\p{Lu}{2}")).alias("capitals"), F.regexp_count("text", F.lit("[!?]")).alias("marks"))
    counted = counted.withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines")))
    one = lambda name: F.greatest(F.col(name), F.lit(1))
    return counted.select(
        "doc_id", *(F.col(name).cast("long") for name in COUNTS),
        (F.col("word_chars") / one("n_words")).alias("mean_word"),
        (F.col("n_symbols") / one("word_chars")).alias("symbol_share"),
        (F.col("n_dup_lines") / F.greatest(F.size("lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / one("n_words")).alias("repeat_share"),
        (F.col("distinct") / one("n_words")).alias("distinct_share"),
        (2 * F.col("capitals") / one("word_chars")).alias("capital_share"),
        (F.col("marks") / one("n_words")).alias("mark_share"))


def learn_rules(labelled: DataFrame, bad: str = "bad", bins: int = 32, most_rules: int = 12,
                most_conditions: int = 3, precision: float = 0.8, least_covered: int = 5) -> list[Rule]:
    """Rules that reject rows, in order.

    ``labelled`` has the statistics and the boolean column ``bad``; rows without a
    label are left out. A rule is taken if, among the rows held back for pruning, at
    least ``precision`` of those it covers are bad, and it covers ``least_covered``
    bad ones among those it grew from; learning ends with the first that isn't.
    Without bad rows there are no rules.
    """
    labelled = labelled.where(F.col(bad).isNotNull())
    cuts = labelled.approxQuantile(STATISTICS, [i / bins for i in range(1, bins)], 0.001)
    edges = {name: sorted(set(values)) for name, values in zip(STATISTICS, cuts)}
    bin_of = F.array(*(F.struct(F.lit(name).alias("statistic"), sum(
        ((F.col(name) >= edge).cast("int") for edge in edges[name]), F.lit(0)).alias("bin")) for name in STATISTICS))
    rows = cut_lineage(labelled.select(F.col(bad).cast("int").alias("bad"), *STATISTICS, bin_of.alias("bins"),
                                       (F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0).alias("pruning")))
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rest = reduce(lambda frame, rule: frame.where(~covers(rule)), rules, rows)
        rule = _grow(rest.where("not pruning"), edges, most_conditions, least_covered)
        rule = rule and _prune(rest.where("pruning"), rule, precision)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, edges: dict[str, list[float]], most: int, least_covered: int) -> Rule:
    rule: Rule = []
    while len(rule) < most:
        counts = (rows.where(covers(rule)).select("bad", F.inline("bins")).groupBy("statistic", "bin")
                  .agg(F.sum("bad").alias("bad"), F.count("*").alias("all")).collect())
        by = {(row["statistic"], row["bin"]): (row["bad"], row["all"]) for row in counts}
        sums = {name: [by.get((name, i), (0, 0)) for i in range(len(edges[name]) + 1)] for name in edges}
        bad, total = (sum(column) for column in zip(*sums[STATISTICS[0]]))
        if not bad or bad == total:
            break
        gains = [(_gain(part, (bad, total)), Condition(name, above, edge))
                 for name in edges for i, edge in enumerate(edges[name]) for above in (True, False)
                 if (part := tuple(map(sum, zip(*(sums[name][i + 1:] if above else sums[name][:i + 1])))))
                 and part[0] >= least_covered]
        best = max(gains, default=(0, None))
        if best[0] <= 0:
            break
        rule.append(best[1])
    return rule


def _gain(part: tuple[int, int], whole: tuple[int, int]) -> float:
    """Bad rows kept, times the bits by which each is less of a surprise than before."""
    return part[0] * (log2(part[0] / part[1]) - log2(whole[0] / whole[1]))


def _prune(rows: DataFrame, rule: Rule, precision: float) -> Rule:
    """The beginning of the rule that gets most right on other rows, or nothing."""
    starts = [rule[:i] for i in range(1, len(rule) + 1)]
    found = rows.agg(*(F.sum(F.when(covers(start), F.col("bad"))) for start in starts),
                     *(F.count(F.when(covers(start), 1)) for start in starts)).first()
    scored = [(2 * (bad or 0) - total, start) for bad, total, start in zip(found, found[len(starts):], starts)
              if total and (bad or 0) >= precision * total]
    return max(scored, key=lambda one: one[0], default=(0, []))[1]


def rejection(rules: list[Rule]) -> Column:
    """The first rule that covers a row, in words; null if none does."""
    column = F.lit(None).cast("string")
    for rule in reversed(rules):
        column = F.when(covers(rule), F.lit(" and ".join(map(str, rule)))).otherwise(column)
    return column


def quality_verdicts(docs: DataFrame, labels: DataFrame, least_words: int = 50) -> DataFrame:
    """Per document: doc_id, the five counts, base_failed, kept, and the rule that rejects it.

    ``labels`` has doc_id and quality (1 good, 0 bad); the rules are learned from all
    documents that have one. A text of fewer than ``least_words`` words, or with over
    half of its words in repeated runs of three, fails at once; others are kept unless
    a rule applies. Null and empty texts have no words and fail. Repeated rows give
    repeated results; documents without a doc_id are judged but not learned from.
    """
    found = cut_lineage(with_statistics(docs))
    quality = labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = found.withColumn("base_failed", failed)
    rule = rejection(learn_rules(judged.where("not base_failed").join(quality, "doc_id")))
    return (judged.withColumn("rule", F.when(~F.col("base_failed"), rule))
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
