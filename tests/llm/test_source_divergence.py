"""The audit of sources against a plain recount, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shopflow.llm import source_divergence
from shopflow.llm.source_divergence import audit_sources, skyband

SCHEMA = "doc_id long, text string, lang string, source string, term int"


def recounted(rows, min_docs, top):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    groups, documents = {}, {}
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    out = set()
    share = lambda counts, t, kept: 1 + 10**9 * (counts[t] + 5) // (sum(counts[k] for k in kept) + 5 * len(kept))
    for (lang, source), counts in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= min_docs]
        every = sum((c for (other, _), c in groups.items() if other == lang), Counter())
        pairs = [(sum(abs(share(counts, t, kept) - share(c, t, kept)) for t in kept), s)
                 for (other, s), c in groups.items() if other == lang and s != source]
        terms = [(share(counts, t, kept) - share(every, t, kept), t) for t in kept if counts[t]]
        for part, found in (("pair", pairs), ("term", [x for x in terms if x[0] > 0])):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:top if part == "term" else None], 1)}
    return out


@pytest.mark.parametrize("top, held, cells", [(3, 200_000, 2_000_000), (50, 5, 4)])
def test_reports_match_a_recount(spark, monkeypatch, top, held, cells):
    monkeypatch.setattr(source_divergence, "HELD", held)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    monkeypatch.setattr(source_divergence, "SLICE", max(7, cells))
    pick = random.Random(top)
    words = [f"{a}{b}" for a in ("Wa", "ö", "İx", "中") for b in "abcdefgh"]
    texts = [" ".join(pick.choices(words, range(1, len(words) + 1), k=pick.randint(0, 40))) + pick.choice(["", "!2", "\n", "\x7fa"]) for _ in range(120)]
    rows = [(i, pick.choice([t, t, t, None]), pick.choice(["de", "fr", None]), pick.choice(["s1", "s2", "", None, "é"]), 1) for i, t in enumerate(texts)]
    rows += [(500, "rare words", "xx", "one", 1), (501, None, "xx", "two", 1), (502, "", "yy", "one", 1)]
    got = audit_sources(spark.createDataFrame(rows * 2, SCHEMA).repartition(6), min_docs=12, top=top)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == recounted(rows * 2, 12, top)
    assert {r[:5] for r in found if r[0] == "xx"} == {("xx", "one", "pair", "two", 0), ("xx", "two", "pair", "one", 0)}


def test_no_rows_give_no_report(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_keeps_what_few_others_beat():
    pick = np.random.default_rng(1)
    rows = pd.DataFrame({"term": [f"{i:04d}".encode() for i in pick.permutation(700)], "times": pick.integers(0, 40, 700), "lang_times": pick.integers(0, 40, 700)})
    beaten = [((rows.times >= r.times) & (rows.lang_times <= r.lang_times) & (rows.term < r.term)).sum() for r in rows.itertuples()]
    assert set(skyband(rows, 5, block=64).index) == {i for i, n in enumerate(beaten) if n < 5}
