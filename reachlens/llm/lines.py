"""Removal of lines that repeat, or nearly repeat, a line seen elsewhere.

Lines are normalised (lower case, no outer blanks) and equal ones collapse by hash.
Each distinct line gets a SimHash of its words, long ones weighing more, and its words are dealt to a few classes
by hash, of which the longest words are its keys. Lines that share a key are candidates
if their lengths and SimHashes are close; their edit similarity decides. Before candidates
are compared with each other, each is with the closest of a few heads: the first line of its
key and, where a key is common, the first ones that also share a block of the SimHash. Then
each is compared with the line that is closest by SimHash. Lines that this connects aren't
paired again, so that a line with thousands of variants doesn't take millions of pairs. Of
every connected group of lines the first occurrence stays.

All of it is DataFrame code: the 126 bit counters of a SimHash are packed three to a
number and summed by one aggregation over the words, combined before the shuffle. With
half as many bits, lines that only share common words would pass by the million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.llm.graph import components
from reachlens.llm.session import Steps

#: Marks that separate words, so that the bars of a table don't outvote what its cells say.
MARKS = "\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: White space that a line without content may hold.
BLANKS = " \t\r\x0b\x0c\xa0\u3000"
#: A letter of a script that puts no blanks between words; each two in a row count as a word.
#: Thai, Lao, Tibetan, Myanmar, Khmer, Japanese syllables and Chinese characters.
UNSPACED = "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U000323af]"
#: Classes of words, each of which gives a line one key.
CLASSES = 4
#: Weight of words of more than three bytes. The short ones are common to most lines of a language.
LONG_WORD = 4
#: What tells at a glance that two lines can't be similar: both halves of the SimHash and the length.
SEEN = ("bits", "bits2", "chars")
#: Lines of a key from which on blocks of the SimHash, of so many bits, have heads of their own.
COMMON_KEY, BLOCK = 512, 9
#: How often every line is compared with its closest one before all other pairs are.
CLOSEST_TURNS = 2
#: Lowest bit of each of the three counters in a number.
LOWEST = 1 | 1 << 21 | 1 << 42


def counters(word: Column, weight: Column, name: str) -> list[Column]:
    """Weighted sums over words: number i counts bits i, i + 21 and i + 42 of their hashes,
    21 bits apart, enough for lines of a quarter of a million words."""
    return [F.sum(weight * F.shiftrightunsigned(word, i).bitwiseAND(F.lit(LOWEST))).alias(f"{name}{i}") for i in range(21)]


def votes(words: Column, name: str) -> Column:
    """Bit b of 63 is set if it is set in the hashes of words with over half of the weight.

    What a counter lacks to one more than half of the weight is added in such a way that
    its highest bit tells."""
    lacking = ((1 << 20) - 1 - F.shiftright(words, 1)) * LOWEST
    bits = F.lit(0).cast("long")
    for i in range(21):
        bits = bits.bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.col(f"{name}{i}") + lacking, 20).bitwiseAND(F.lit(LOWEST)), i))
    return bits


def spaced(text: Column) -> Column:
    """Words with blanks between them."""
    plain = F.translate(text, MARKS, " " * len(MARKS))
    pairs = F.regexp_replace(plain, f"(?=({UNSPACED}{{2}})){UNSPACED}", "$1 ")
    # most texts have no character of three bytes or more, and need no search
    wide = F.octet_length(plain) >= F.char_length(plain) + 2
    return F.when(wide & plain.rlike(UNSPACED), pairs).otherwise(plain)


def line_table(docs: DataFrame, min_words: int, min_chars: int) -> DataFrame:
    """(doc_id, copy, place, line, chars, bits, bits2, key0, key1, ...) for every line that isn't blank.

    Lines that are short in words and in characters have no ``bits``."""
    texts = docs.select("doc_id", F.hash("text").alias("copy"), F.split(F.lower("text"), "\n").alias("lines"))
    # a line is hashed before its words are told apart, so once and not once a word
    lines = (texts.select("doc_id", "copy", F.posexplode("lines").alias("place", "text"))
             .where(F.translate("text", BLANKS, "") != "")
             .select("doc_id", "copy", "place", F.xxhash64(F.trim("text")).alias("line"),
                     F.char_length(F.trim("text")).alias("chars"), F.split(spaced(F.col("text")), " ").alias("words")))
    # the first word stays even if empty, for lines of marks alone
    words = (lines.select("doc_id", "copy", "place", "line", "chars", F.posexplode("words").alias("at", "word"))
             .where("word <> '' or at = 0")
             .withColumn("weight", F.when(F.octet_length("word") > 3, LONG_WORD).when(F.col("word") != "", 1).otherwise(0).cast("long"))
             .withColumn("length", F.least(F.char_length("word"), F.lit(127)).cast("long"))
             .withColumn("word", F.when(F.col("word") != "", F.xxhash64("word"))))
    longest = F.shiftleft("length", 56).bitwiseOR(F.shiftrightunsigned("word", 8))
    keys = [F.max(F.when(F.pmod("word", F.lit(CLASSES)) == i, longest)).alias(f"key{i}") for i in range(CLASSES)]
    summed = words.groupBy("doc_id", "copy", "place", "line", "chars").agg(
        F.count("word").alias("n"), F.sum("weight").alias("weight"), *counters(F.col("word"), F.col("weight"), "s"),
        *counters(F.when(F.col("word").isNotNull(), F.xxhash64("word")), F.col("weight"), "t"), *keys)
    compared = F.col("weight").between(1, (1 << 20) - 1) & ((F.col("n") >= min_words) | (F.col("chars") >= min_chars))
    return summed.select("doc_id", "copy", "place", "line", "chars", F.when(compared, votes(F.col("weight"), "s")).alias("bits"),
                         F.when(compared, votes(F.col("weight"), "t")).alias("bits2"),
                         *(f"key{i}" for i in range(CLASSES)))


def line_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """(line, text) of the normalised lines that stand at ``places`` (line, doc_id, place, copy)."""
    wanted = (places.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("line", "place")).alias("lines"))
              .toDF("id", "number", "lines"))
    texts = docs.select("doc_id", F.hash("text").alias("copy"), "text")
    return (texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["id"]) & (texts["copy"] == wanted["number"]))
            .select("lines", F.explode(F.array(F.split("text", "\n"))).alias("all"))
            .select(F.inline(F.transform("lines", lambda one: F.struct(
                one["line"].alias("line"), F.get("all", one["place"]).alias("text")))))
            .select("line", F.trim(F.lower("text")).alias("text"))
            .dropDuplicates(["line"]))


def differing(a: Column, b: Column) -> Column:
    """Array of what is left of two texts without the beginning that they share, found by bisection."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(20))))
    shared = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= F.char_length(a)) & (F.left(a, at + step) == F.left(b, at + step)), at + step).otherwise(at))
    return F.get(F.transform(F.array(shared), lambda at: F.array(F.substr(a, at + 1), F.substr(b, at + 1))), F.lit(0))


def edits_by_word(a: str, b: str) -> Column:
    """Edits that turn one text into the other if word i becomes word i: never fewer than
    the edit distance, and found in a time that grows with the length alone."""
    words = [F.split(a, " "), F.split(b, " ")]
    edits = F.zip_with(*words, lambda x, y: F.levenshtein(F.coalesce(x, F.lit("")), F.coalesce(y, F.lit(""))))
    return F.aggregate(edits, F.abs(F.size(words[0]) - F.size(words[1])), lambda total, one: total + one)


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of lines whose edit similarity is high enough.

    Beginnings and ends that both lines share take no edits and are set aside first, as
    the time for an edit distance grows with the product of the lengths."""
    longest = F.greatest(F.char_length("text_a"), F.char_length("text_b"))
    left = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .withColumn("allowed", F.floor((1 - similarity) * longest + 1e-9).cast("int"))
            .where(F.abs(F.char_length("text_a") - F.char_length("text_b")) <= F.col("allowed"))
            # a few thousand pairs take little room but long to compare, so Spark must not gather them in one task
            .repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for _ in range(2):  # from the front, then from the back
        # exploding an array of one computes it once, not at every use
        rest = F.explode(F.array(differing(F.col("text_a"), F.col("text_b")))).alias("rest")
        left = left.select("a", "b", "allowed", rest).select(
            "a", "b", "allowed", F.reverse(F.col("rest")[0]).alias("text_a"), F.reverse(F.col("rest")[1]).alias("text_b"))
    # the time grows with the limit, beyond which levenshtein gives -1, and most similar lines need few edits
    near = F.when(edits_by_word("text_a", "text_b") <= F.col("allowed"), True)
    for part in (16, 4):
        near = near.when(within(F.floor(F.col("allowed") / part).cast("int")), True)
    return left.where(near.otherwise(within(F.col("allowed")))).select("a", "b")


def within(edits: Column) -> Column:
    return F.call_function("levenshtein", F.col("text_a"), F.col("text_b"), edits) >= 0


def closest_first(pairs: DataFrame, texts: DataFrame, links: DataFrame, similarity: float, steps: Steps) -> DataFrame:
    """``links`` and as many of the similar ``pairs`` (a, b, apart) as connect what all of them would.

    Every line is compared with the one that it is least apart from, twice over. What that
    connects needs no further comparison, which leaves the pairs between different groups."""
    for turn in range(CLOSEST_TURNS):
        best = F.min(F.struct("apart", "a", "b")).alias("best")
        closest = steps.store(pairs.select("*", F.explode(F.array("a", "b")).alias("line")).groupBy("line").agg(best)
                              .select("best.a", "best.b").distinct(), f"closest {turn}")
        links = links.unionByName(steps.store(similar(closest, texts, similarity), f"links {turn}"))
        groups = components(links)
        pairs = steps.store(
            pairs.join(closest, ["a", "b"], "left_anti")
            .join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
            .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b", "apart"), f"left {turn}")
        steps.drop(f"closest {turn}", f"left {turn - 1}")
    rest = steps.store(similar(pairs.select("a", "b"), texts, similarity), "rest")
    steps.drop(f"left {CLOSEST_TURNS - 1}")
    return links.unionByName(rest)


def with_heads(keyed: DataFrame) -> DataFrame:
    """``keyed`` (line, bits, bits2, chars, key) next to the first line (line_b, ...) of the key. In a
    common key also next to the first line of each block of SimHash bits, which variants of a line mostly share."""
    size = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.array(*(F.struct(F.lit(f"{name}{low}").alias("block"),
                                F.shiftrightunsigned(name, low).bitwiseAND(F.lit((1 << BLOCK) - 1)).alias("value"))
                       for name in ("bits", "bits2") for low in range(0, 63, BLOCK)))
    whole = F.array(F.struct(F.lit("").alias("block"), F.lit(0).cast("long").alias("value")))
    parts = keyed.join(size, "key").select("line", *SEEN, "key", F.inline(
        F.when(F.col("n") < COMMON_KEY, whole).otherwise(F.concat(whole, blocks))))
    place = ["key", "block", "value"]
    heads = (parts.groupBy(*place).agg(F.min(F.struct("line", *SEEN)).alias("head"))
             .select(*place, *(F.col(f"head.{name}").alias(f"{name}_b") for name in ("line", *SEEN))))
    return parts.join(heads, place).where("line <> line_b")


def near_lines(docs: DataFrame, distinct: DataFrame, max_bits: int, similarity: float, steps: Steps) -> DataFrame:
    """Links (a, b) that connect all different lines whose edit similarity is high enough."""
    keyed = (distinct.where("bits is not null")
             .select("line", *SEEN, F.explode(F.array(*(f"key{i}" for i in range(CLASSES)))).alias("key"))
             .where("key is not null"))
    differing_bits = [F.bit_count(F.col(name).bitwiseXOR(F.col(f"{name}_b"))) for name in ("bits", "bits2")]
    close = ((differing_bits[0] + differing_bits[1] <= max_bits)
             & (F.abs(F.col("chars") - F.col("chars_b")) <= (1 - similarity) * F.greatest("chars", "chars_b") + 1e-9))

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        return steps.store(line_texts(docs, distinct.join(wanted, "line").select("line", "first.*")), "texts")

    def candidates(joined: DataFrame) -> DataFrame:
        return steps.store(joined.where(close).select(F.col("line").alias("a"), F.col("line_b").alias("b"),
                                                      (differing_bits[0] + differing_bits[1]).alias("apart")).distinct(), "pairs")

    heads = candidates(with_heads(keyed))
    closest = heads.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", "best.b")
    to_heads = steps.store(similar(closest, texts_of(heads), similarity), "to heads")
    steps.drop("pairs", "texts")
    tops = components(to_heads).toDF("line", "top")
    known = steps.store(keyed.join(tops, "line", "left").withColumn("top", F.coalesce("top", "line")), "keys")
    others = known.select("key", *(F.col(name).alias(f"{name}_b") for name in ("line", *SEEN, "top")))
    pairs = candidates(known.join(others, "key").where("line < line_b and top <> top_b"))
    steps.drop("keys")
    rest = closest_first(pairs, texts_of(pairs), to_heads, similarity, steps)
    steps.drop("pairs", "texts")
    return rest


def dedup_lines(docs: DataFrame, min_words: int = 5, max_bits: int = 32, similarity: float = 0.8,
                min_chars: int = 20) -> DataFrame:
    """``docs`` with the remaining text, and the columns n_lines and n_removed.

    Lines end at a line feed. A line goes if an equal one stands in a document of smaller
    doc_id or earlier in the same one; blank lines stay. One of ``min_words`` words or
    ``min_chars`` characters also goes if it is similar to such a line (``similarity``: one
    minus edits over the longer length) or connected to it through similar ones.
    ``n_chars`` follows the text
    where there is such a column. A null text stays null with no lines. Rows that
    repeat a doc_id and its text are treated alike. Lines of over a quarter of a million words
    are compared as a whole only. Columns of ``docs`` named like the two new ones give way.
    """
    docs = docs.drop("n_lines", "n_removed")
    steps = Steps(docs.sparkSession)
    lines = steps.store(line_table(docs, min_words, min_chars), "lines")
    distinct = steps.store(lines.groupBy("line").agg(
        F.min(F.struct("doc_id", "place", "copy")).alias("first"),
        *(F.min(name).alias(name) for name in (*SEEN, *(f"key{i}" for i in range(CLASSES))))), "distinct")
    groups = components(near_lines(docs, distinct, max_bits, similarity, steps)).toDF("line", "component")
    members = distinct.join(groups, "line").select("line", "component", "first")
    heads = members.groupBy("component").agg(F.min("first").alias("head"))
    changed = members.join(heads, "component").select("line", "head")
    kept = distinct.join(changed, "line", "left").select("line", F.coalesce("head", "first").alias("head"))
    here = F.struct("doc_id", "place", "copy")
    gone = steps.store(lines.select("doc_id", "copy", "place", "line").join(kept, "line").where(here != F.col("head"))
                       .groupBy("doc_id", "copy").agg(F.collect_list("place").alias("gone")).toDF("__id", "__copy", "__gone"), "gone")
    steps.drop("lines", "distinct", "to heads", "rest", *(f"links {turn}" for turn in range(CLOSEST_TURNS)))

    every = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__gone"))
    text = F.when(F.col("__gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("__lines", i)), "\n"))
    joined = docs.join(gone, docs["doc_id"].eqNullSafe(gone["__id"]) & (F.hash(docs["text"]) == gone["__copy"]), "left")
    result = (joined.withColumn("__lines", every)
              .withColumns({"text": text, "n_lines": F.coalesce(F.size("__lines"), F.lit(0)).cast("long"),
                            "n_removed": F.coalesce(F.size("__gone"), F.lit(0)).cast("long")}))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns, "n_lines", "n_removed")
