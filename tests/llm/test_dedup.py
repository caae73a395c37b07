"""Deduplication operators against brute force, on small made-up texts."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shopflow.llm.exact_dedup import drop_exact_copies, find_exact_copies
from shopflow.llm.line_dedup import dedup_lines
from shopflow.llm.sentence_dedup import dedup_sentences
from shopflow.llm.simhash import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string"


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def result(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def later_runs_removed(docs, span):
    """Lines that stay, by looking at every run of lines in order of id and position."""
    first, covered = {}, set()
    for i, text in sorted(docs.items()):
        lines = [(k, line.strip()) for k, line in enumerate(text.split("\n")) if line.strip()]
        for k in range(len(lines) - span + 1):
            run = tuple(line for _, line in lines[k:k + span])
            start, end = lines[k][0], lines[k + span - 1][0]
            if run not in first:
                first[run] = (i, end)
                continue
            doc, last = first[run]
            covered |= {(i, p) for p in range(max(start, last + 1) if doc == i else start, end + 1)}
    return {i: "\n".join(line for k, line in enumerate(text.split("\n")) if (i, k) not in covered)
            for i, text in docs.items()}


def test_line_windows_match_brute_force(spark):
    pick = random.Random(7)
    docs = {i: "\n".join(pick.choice(["a", "b", " c ", "", "d"]) for _ in range(pick.randint(1, 25))) for i in range(60)}
    got = result(dedup_lines(frame(spark, list(docs.items()))), "text")
    assert {i: t for i, (t,) in got.items()} == later_runs_removed(docs, 3)


def test_line_windows_on_odd_rows(spark):
    rows = [(1, "a\nb\nc", 9), (None, "a\nb\nc", 9), (3, None, 9), (4, "", 9), (5, "x\na\nb\nc", 9), (5, "x\na\nb\nc", 9)]
    out = dedup_lines(frame(spark, rows, "doc_id long, text string, kept_parts int"))
    assert out.columns == ["doc_id", "text", "kept_parts", "n_removed"]
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([
        (None, "a\nb\nc", 9, 0), (1, "", 9, 3), (3, None, 9, None), (4, "", 9, 0), (5, "x", 9, 3), (5, "x", 9, 3)], key=repr)
    assert dedup_lines(frame(spark, [])).count() == 0


def later_spans_removed(docs, span, min_chars):
    """Sentences that stay, by looking at every shortest run of sentences that is long enough."""
    runs, covered, cut = set(), set(), {i: re.split(r"(?<=[.!?\n])", text) for i, text in docs.items()}
    for i, sentences in cut.items():
        real = [(k, s.strip()) for k, s in enumerate(sentences) if s.strip()]
        enough = lambda a, b: b - a >= span and sum(len(s) for _, s in real[a:b]) >= min_chars
        ends = range(len(real) + 1)
        for a, b in [(a, b) for a in ends for b in ends[a:] if enough(a, b)]:
            if not (enough(a, b - 1) and enough(a + 1, b)):
                runs.add((i, real[a][0], real[b - 1][0], tuple(s for _, s in real[a:b])))
    first = {}
    for i, start, end, run in sorted(runs):
        if run not in first:
            first[run] = (i, start, end)
        elif i != first[run][0] or start != first[run][1]:
            covered |= {(i, p) for p in range(max(start, first[run][2] + 1) if i == first[run][0] else start, end + 1)}
    return {i: "".join(s for k, s in enumerate(sentences) if (i, k) not in covered) for i, sentences in cut.items()}


@pytest.mark.parametrize("shared_ids", [False, True])
def test_sentence_spans_match_brute_force(spark, shared_ids):
    pick = random.Random(9)
    docs = {i: "".join(pick.choice(["Aa.", " Bb bb!", "\n", " Cc cc cc cc?", " d."]) for _ in range(pick.randint(1, 20))) for i in range(50)}
    other = [(99, "Two texts share this id."), (99, "This is the other one.")] if shared_ids else []
    got = result(dedup_sentences(frame(spark, list(docs.items()) + other), span=2, min_chars=12).where("doc_id < 99"), "text")
    assert {i: t for i, (t,) in got.items()} == later_spans_removed(docs, 2, 12)


def test_repeated_passage_goes_from_all_documents_but_the_first(spark):
    passage = "The quick brown fox jumps over it. A lazy dog sleeps in the warm sun. Nobody wakes it up today! So it goes on and on, all day long."
    rows = [(i, f"Own start {i}. {passage} Own end {i}.") for i in range(4)] + [(9, "Yes. No. Yes."), (10, "Yes. No. Yes."), (11, None), (11, ""), (12, "x. " * 50_000)]
    got = result(dedup_sentences(frame(spark, rows)), "text", "n_removed")
    assert got[0] == (rows[0][1], 0)
    assert [got[i][0] for i in (1, 2, 3)] == [f"Own start {i}. Own end {i}." for i in (1, 2, 3)]
    assert got[9][1] == got[10][1] == 0 and got[12][1] > 49_000
    assert dedup_sentences(frame(spark, [])).count() == 0


@pytest.mark.parametrize("passage", [
    "A long sentence tells of the harbour and its many old boats. Another one tells of the people who mend the nets there.",
    "".join(f" {w}!" for w in "up down left right in out over under near far here there now then soon late so on".split()).strip(),
    "The boats come home in the evening with the tide and the wind. They rest. All is well."])
def test_passages_of_long_and_of_short_sentences_go_whole(spark, passage):
    rows = [(i, f"{own} starts this text in its very own way, as no other does. {passage} {own} ends it here, "
                f"in words that are found in no other text.") for i, own in enumerate(["Ann", "Bob", "Cem"])]
    got = result(dedup_sentences(frame(spark, rows), min_chars=60), "text")
    assert got == {i: (text if i == 0 else text.replace(f" {passage}", ""),) for i, text in rows}


@pytest.mark.parametrize("slot_size", [1, 4, 1_000])
def test_exact_copies_match_brute_force(spark, slot_size):
    pick = random.Random(slot_size)
    docs = [(i, pick.choice([None, "", "Ab c", "aB c", "É", "é", "long " * 5_000, str(i)])) for i in range(120)]
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for i, t in docs:
        groups.setdefault(lower(t), []).append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    df = frame(spark, docs)
    assert result(find_exact_copies(df, slot_size=slot_size), "keep_id", "group_size", "kept", "text_sha256") == want
    assert {r.doc_id for r in drop_exact_copies(df).collect()} == {max(g) for g in groups.values()}


def fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(3)
    texts = [None, "", " \t", "one", "One", "a b c d"]
    for _ in range(12):
        words = [f"w{pick.randint(0, 999)}" for _ in range(400)]
        for _ in range(5):
            words = words[:-1] + [f"w{pick.randint(0, 999)}"]
            texts.append(" ".join(words))
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    df = frame(spark, list(enumerate(texts)))
    assert result(near_duplicates(df), "fingerprint", "component_id") == {
        i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert len(set(group)) < len(texts) - 20
    assert {r.doc_id for r in drop_near_duplicates(df).collect()} == set(group)


def test_near_duplicates_on_odd_rows(spark):
    df = frame(spark, [(None, "a b c"), (2, "a b c"), (2, "a b c")])
    assert [r.component_id for r in near_duplicates(df).orderBy("doc_id").collect()] == [None, 2, 2]
    assert near_duplicates(frame(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(df, max_bits=3)


def test_dedup_keeps_some_copy_of_every_line(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    lines = lambda df: df.select(F.explode(F.split("text", "\n")).alias("l")).select(F.trim("l")).distinct()
    assert lines(docs).exceptAll(lines(dedup_lines(docs))).where("`trim(l)` <> ''").count() == 0
