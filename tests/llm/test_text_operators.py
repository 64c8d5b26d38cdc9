"""Text operators against brute-force versions on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import re
import struct

import pytest
from xxhash import xxh64_intdigest

from reachlens.llm import (bpe, decontamination, licenses, lines, quality, repeats, simhash, token_counts, toxicity,
                           warc)
from reachlens.llm.session import shared_folder

WORDS = [f"w{i * i % 97}x{i % 13}" for i in range(400)]
LONG = " ".join(WORDS)
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG.replace("w4x2", "other")), (4, None), (5, ""), (6, " \n\t "), (7, "one two"),
    (8, "The Café  costs\n\n12!!  <|endoftext|> it's   fine\x1c.　end "), (9, "a" * 3000), (None, "no id here"),
    (10, "Released under the MIT License; also Apache License, Version 2.0."), (7, "one two"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, place string").repartition(3)


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("common", [0, 0.01, 2])
def test_token_counts_equal_those_of_the_library(docs, common):
    from tokenizers import Tokenizer

    file = vocabulary("byte_bpe_50k.json")
    whole = Tokenizer.from_file(file)
    expected = [(i, len((t or "").encode()), n := len(whole.encode(t or "", add_special_tokens=False).ids), n > 1024)
                for i, t in TEXTS]
    assert ordered(token_counts.count_tokens(docs, file, common=common).collect()) == ordered(expected)
    assert token_counts.count_tokens(docs.limit(0), file, common=common).count() == 0


@pytest.mark.parametrize("piece", [50, 65_536])
def test_ids_joined_from_pieces_equal_those_of_whole_texts(docs, piece):
    from tokenizers import Tokenizer

    file = vocabulary("word_bpe_49k.json")
    whole = Tokenizer.from_file(file)

    def digests(text):
        ids = whole.encode(text, add_special_tokens=False).ids
        return (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                hashlib.sha256(whole.decode(ids, skip_special_tokens=False).encode()).hexdigest())

    expected = [(i, *digests(t or "")) for i, t in TEXTS]
    assert ordered(bpe.encode_documents(docs, file, piece).collect()) == ordered(expected)


def test_words_are_encoded_once_whatever_marks_follow():
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    whole, encoded = encoder.tokenizer, []

    class Counted:
        def __getattr__(self, name):
            return getattr(whole, name)

        def encode_batch_fast(self, rows, **options):
            encoded.extend(word for row in rows for word in row.split())
            return whole.encode_batch_fast(rows, **options)

    def expected(text):
        ids = whole.encode(text, add_special_tokens=False).ids
        return bpe.digest(struct.pack(f"<{len(ids)}I", *ids), whole.decode(ids, skip_special_tokens=False))

    encoder.tokenizer = Counted()
    words = [a + b + c for a in ("Zum", "éta", "qua") for b in ("lor", "ß", "ix") for c in ("", "en", "thr")]
    texts = [" ".join(word + marks for word in words) for marks in ("", ",", ".", "!?")]
    assert encoder.digests(texts) == [expected(text) for text in texts]
    assert sorted(encoded) == sorted([*words, ",", ".", "!?"])
    # lower case splits the first word; the others have marks that belong to more than the end
    odd = ["İzmir Ankara", "a). it's. it's' ½. <|endoftext|>. x<|endoftext|>y, e\u0301. \u0301. ... 12, ΟΔΟΣ."]
    assert encoder.digests(odd) == [expected(text) for text in odd]


def test_repeated_windows_equal_a_scan_of_all_windows(docs):
    rows = [(i, t) for i, t in TEXTS if i is not None]
    first: dict = {}
    split = re.compile("[^\x20\x09-\x0d]+").findall
    for i, t in sorted(rows, key=lambda r: r[0]):
        words = split(t or "")
        for at in range(len(words) - 19):
            first.setdefault(tuple(words[at:at + 20]), (i, at))
    expected = []
    for i, t in rows:
        words = split(t or "")
        gone = {k for at in range(len(words) - 19) if first[tuple(words[at:at + 20])] < (i, at) for k in range(at, at + 20)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i, len(words), len(gone), kept))
    got = repeats.remove_repeats(docs.where("doc_id is not null")).drop("kept_sha256")
    assert ordered(got.collect()) == ordered(expected)


def test_near_duplicate_groups_equal_all_comparisons(docs):
    def bits(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x20\x09-\x0d]+", words)
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in TEXTS if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = simhash.near_duplicates(docs).where("doc_id is not null").distinct().collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_large_blocks_of_fingerprints_are_compared_in_chunks(spark):
    distinct = spark.createDataFrame([(1 << i | 1 << j,) for i in range(20) for j in range(i)], "bits long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(distinct, 3, cell=16).collect()]
    seen, todo = set(), [3]
    while todo:
        one = todo.pop()
        if one not in seen:
            seen.add(one)
            todo += [b if a == one else a for a, b in links if one in (a, b)]
    assert len(seen) == 190


def test_repeated_lines_keep_their_first_occurrence(spark):
    long_line = " ".join(WORDS[:60])
    edited = long_line.replace(WORDS[7], WORDS[7] + "s", 1)
    made_up = spark.createDataFrame(
        [(1, f"{long_line}\nshort line\nfive words make a line"), (2, f"Five words make a LINE\nshort line\n{edited}"),
         (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in lines.dedup_lines(made_up).collect()}
    assert got[1].n_removed == 0 and got[2].text == "" and got[2].n_removed == 3
    assert got[3].text is None and got[4].text == ""


def test_lines_with_a_changed_word_are_removed(spark):
    rows = [" ".join(WORDS[at:at + n]) for n in (6, 10, 20) for at in range(0, 300, n)]
    changed = [" ".join([*(words := row.split())[:i % 5], "new", *words[i % 5 + 1:]]) for i, row in enumerate(rows)]
    made_up = spark.createDataFrame([(1, "\n".join(rows[:50])), (2, "\n".join(changed[:50])),
                                     (3, "\n".join(rows[80:])), (4, "\n".join(changed[80:]))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in lines.dedup_lines(made_up).collect()}
    assert got[2] == 50 and got[4] == len(rows) - 80


def test_short_lines_and_lines_without_blanks_are_removed(spark):
    chinese = "春天来了公园里的花都开了孩子们在草地上放风筝老人坐在长椅上聊天"
    made_up = spark.createDataFrame(
        [(1, f"Menu\n\n{chinese}\n* * *"), (2, f"menu\n\n{chinese}\nnew\n* * *"), (3, chinese.replace("老人", "大人"))],
        "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.dedup_lines(made_up).collect()}
    assert got == {1: f"Menu\n\n{chinese}\n* * *", 2: "\nnew", 3: ""}


def test_similar_lines_are_those_within_the_edit_distance(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    texts = ["", "a", "the same words here", "the same words there", "same words here", "here the same words",
             "the sane wörds here", "the same words here the same words here", "x the same words here", "aaaaaaaaab", "aaaaaaaaaa"]
    held = spark.createDataFrame(list(enumerate(texts)), "line int, text string")
    pairs = [(i, j) for j in range(len(texts)) for i in range(j)]
    got = lines.similar(spark.createDataFrame(pairs, "a int, b int"), held, 0.8).collect()
    expected = [(i, j) for i, j in pairs
                if distance(texts[i], texts[j]) <= 0.2 * max(len(texts[i]), len(texts[j])) + 1e-9]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_variants_of_a_line_are_not_all_compared_with_each_other(spark, monkeypatch):
    # the longest words stand in many unlike lines too, so that those come first of their keys
    longest = [f"{word}{'x' * 20}" for word in WORDS[:40]]
    variants = [" ".join([*longest, *WORDS[50:80], f"one{i}", *WORDS[80:110], f"two{i}"]) for i in range(30)]
    unlike = [" ".join([*longest, *(str(pow(i + 2, n, 999_983)) for n in range(9, 109))]) for i in range(400)]
    compared, similar = [], lines.similar

    def counted(pairs, *others):
        compared.extend(map(tuple, pairs.select("a", "b").collect()))
        return similar(pairs, *others)

    monkeypatch.setattr(lines, "similar", counted)
    made_up = spark.createDataFrame([(1, "\n".join(unlike)), (2, "\n".join(variants))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in lines.dedup_lines(made_up).collect()}
    assert got == {1: 0, 2: 29}
    assert len(compared) == len(set(compared)) < 30 * 29 / 4


def test_variants_of_a_line_are_not_all_paired_in_a_common_key(spark, monkeypatch):
    longest = [f"{word}{'x' * 20}" for word in WORDS[:40]]
    variants = [" ".join([*longest, *WORDS[50:80], f"one{i}", *WORDS[80:110], f"two{i}"]) for i in range(100)]
    unlike = [" ".join([*longest, *(str(pow(i + 2, n, 999_983)) for n in range(9, 109))]) for i in range(600)]
    paired, store = [], lines.Steps.store

    def counted(steps, frame, name):
        stored = store(steps, frame, name)
        if name == "pairs":
            paired.append(stored.count())
        return stored

    monkeypatch.setattr(lines.Steps, "store", counted)
    made_up = spark.createDataFrame([(1, "\n".join(unlike)), (2, "\n".join(variants))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in lines.dedup_lines(made_up).collect()}
    assert got == {1: 0, 2: 99}
    assert sum(paired) < 100 * 99 / 4


def test_bars_of_a_table_do_not_make_its_lines_alike(spark):
    rows = spark.createDataFrame([(i, " | ".join(WORDS[9 * i:9 * i + 9])) for i in range(9)], "doc_id int, text string")
    assert lines.line_table(rows, 5, 20).select("bits").distinct().count() == 9


def test_archives_read_back_and_name_revisits(spark):
    page = "<p>" + "same " * 40
    rows = [(3, "http://a", page), (1, "http://b c\r\n", page), (2, None, None), (4, "u", "small"), (5, "v", "small"),
            (6, "w", "x" * 99 + warc.SEPARATOR.decode() * 3)]
    folder = warc.new_folder(shared_folder(spark))
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    for i, _, html in rows:
        assert got[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert got[i].payload_bytes == len((html or "").encode())


def test_benchmark_passages_are_found_with_few_edits(spark):
    item = " ".join(WORDS[100:140])
    held = f"{LONG[:500]} {item[:60]}Z{item[61:]} {LONG[-300:]}"
    made_up = spark.createDataFrame([(1, held), (2, " ".join(WORDS[:90])), (3, None), (4, item.upper())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "tiny"), (9, None)], "item_id long, text string")
    got = decontamination.contaminated(made_up, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (4, 7)}
    assert decontamination.contaminated(made_up, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2), (0, 2, 1)])
def test_halves_of_a_passage_in_neighbouring_texts_do_not_match(order):
    item = decontamination.normalised(LONG[:80])
    texts = [f"{LONG[900:1200]} {item[:40]}", f"{item[40:]} {LONG[500:800]}", ""]
    known = decontamination.index([7], [item], 80, 0.05)
    assert decontamination.matches([texts[i] for i in order], known).empty
    assert decontamination.matches([texts[0] + texts[1]], known)["row"].tolist() == [0]


def test_quotes_from_anywhere_in_an_item_are_found(spark):
    item = decontamination.normalised(LONG[:300])
    quotes = [(at, f"{'. '.join('qz' * 9)} {item[at:at + 80]}") for at in range(len(item) - 79)]
    got = decontamination.contaminated(spark.createDataFrame(quotes, "doc_id long, text string"),
                                       spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == {at for at, _ in quotes}


def test_base_licence_phrases_and_rule_labels(docs):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (got[10].n_words, got[10].n_base, got[10].first_word, got[10].last_word) == (11, 2, 3, 6)
    assert got[10].base_labels == "apache,mit" and "apache-2.0" in got[10].labels and 0 < got[10].score <= 1
    assert got[4].labels == "" and got[4].n_words == 0
    assert len(licenses.rules()) > 200


def test_licences_of_odd_and_repeated_rows_equal_scans_of_each_text(docs):
    texts = [(i, (text or "").lower().encode()) for i, text in TEXTS]
    expected = [(i, n := licenses.word_counts([text])[0], *licenses.scan(text, n)) for i, text in texts]
    assert ordered(licenses.scan_licenses(docs).collect()) == ordered(expected)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_licence_headers_keep_their_labels():
    headers = {  # made up for the test
        "gpl-2.0": "GNU General\n#  Public License version 2", "gfdl-1.3": "GNU Free\n * Documentation License 1.3",
        "cc-by-sa": "Creative  Commons Attribution-ShareAlike", "openrail-m": "Open RAIL-M",
        "mit": "Permission is\n// hereby granted, free of charge, to any person obtaining a copy of this software"}
    assert {label: licenses.scan(text.lower().encode(), 9)[4].split(",")[-1] for label, text in headers.items()} == {
        label: label for label in headers}


def test_texts_are_ruled_out_only_without_licences():
    # made up for the test; long gaps, other scripts and bytes that are no characters stand between the words
    held = ["mit-license", "é cc by", "x GNU\n# General\n# Public  License", "(Apache License)", "xMIT License", "isc licenses",
            "neither the name of " + "é " * 30 + "may be used to endorse or promote products", "cc0", "bcc0", "", "as is"]
    texts = [text.lower().encode() for text in held] + [b"\xff mit \xfe license", b"\xff. mit . license"]
    found = [licenses.scan(text, 9) != licenses.NOTHING for text in texts]
    assert licenses.may_hold_licenses(texts) == found == [c == "y" for c in "yyyynnyynnnny"]


def test_word_counts_equal_runs_of_word_bytes():
    texts = [*map(str.encode, ("", " ", "a", "é9-b", ",a,,b c\n", "two words", "\x00w w\x7f", "[w]{w}")), b"\xff \x80"]
    assert licenses.word_counts(texts) == [len(re.findall(rb"[0-9a-z\x80-\xff]+", text)) for text in texts]
    assert licenses.word_counts([]) == []


def test_fixed_words_stand_in_every_match():
    patterns = {"(perl )?artistic license( version| v)? ?2( 0)?": b"artistic license", "gpl ?v3( 0)?": b"gpl",
                "(in)?( in)?to (may|un(do|did)) (a|b)?": b"to", "x consortium[^.]{0,8000} right": b"x consortium",
                "gnu affero general public licen[sc]e": b"gnu affero general public licen"}
    assert {pattern: licenses.fixed_words(pattern) for pattern in patterns} == patterns
    assert all(re.fullmatch(b"[a-z0-9 ]*", rule.fixed) for rule in licenses.rules())


def test_overlapping_detections_equal_comparing_all(docs):
    phrases = ["gnu general public license version 2", "mit license", "apache license, version 2.0", "gpl v3 or later",
               "general public license", "lesser general public license 2.1", "creative commons attribution sharealike 4.0"]
    text = " ".join(phrases[i * i % 7] + (" and " if i % 3 else " ") for i in range(60)).encode()
    found = [licenses.Detection(*m.span(), n, rule.label) for n, rule in enumerate(licenses.rules())
             if rule.keyword in licenses.single_blanks(text) for m in rule.pattern.finditer(text)]
    kept = []
    for one in found:
        inner = any(o.start <= one.start and one.end <= o.end and o.end - o.start > one.end - one.start
                    and licenses.family(o) == licenses.family(one) for o in found)
        if not inner and all(one.end <= o.start or o.end <= one.start for o in kept):
            kept.append(one)
    assert licenses.detections(text) == sorted(kept) and len(kept) > 20


def test_quality_rules_reject_what_labels_call_bad(spark):
    good = [(i, " ".join(WORDS[i:i + 80])) for i in range(150)]
    bad = [(i, " ".join(f"{w}$#" for w in WORDS[i:i + 80])) for i in range(150, 300)]
    made_up = spark.createDataFrame([*good, *bad, (999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_verdicts(made_up, labels).collect()}
    right = [got[i].kept == (i < 150) for i in range(1, 300, 2) if not got[i].base_failed]
    assert sum(right) >= 0.95 * len(right) > 0
    assert got[999].base_failed and not got[999].kept


def test_toxicity_is_learned_from_confirmed_texts():
    clean = [" ".join(WORDS[i:i + 60]) for i in range(300)]
    toxic = [f"{text} grobian{i % 7} trottel{i % 5}" for i, text in enumerate(clean)]  # made-up insults
    model = toxicity.train(toxic[:80], clean[100:180] + toxic[100:110], prior=0.1)
    scores = model.scores(clean[200:] + toxic[200:] + [""], {})
    assert max(scores[:100]) < min(scores[100:200]) and scores[-1] < 0.5
