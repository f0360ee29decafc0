"""Differences between sources against the formulas, worked out term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import jobs, source_terms


def plain(rows, least=30, smoothing=5, top=50):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        own = {s: groups[lang, s] for known, s in groups if known == lang}
        p = {s: shares(counts) for s, counts in own.items()}
        q = shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(o, sum(abs(p[s][t] - p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, p[s][t] - q[t]) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)
                        if part == "pair" or i <= top]
    return Counter(out)


def table(spark):
    """Made-up texts: a source with a third of the rows, sources without terms, ties and odd rows."""
    rng = random.Random(5)
    words = ["Haus", "haus", "élan", "ÉLAN", "re", "mi", "漢字", "a1b", "x_y", "don't", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [("de" if i % 4 else "en", "big" if i % 3 == 0 else f"s{i % 7}", " ".join(rng.choices(words[i % 5:], k=rng.randint(0, 40))))
            for i in range(700)]
    rows += [(None, None, None), (None, "s1", "alone"), ("de", "silent", "123 456"), ("fr", "only", ""), ("fr", "other", None), rows[0], rows[0]]
    return spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(5)


def test_divergences_match_formulas(spark, monkeypatch):
    documents = table(spark)
    rows = [tuple(r)[:3] for r in documents.collect()]
    expected = plain(rows)
    assert Counter(map(tuple, source_terms.source_divergences(documents).collect())) == expected
    # Small limits: many stripes for a term, many parts for a language, few terms reported.
    monkeypatch.setattr(source_terms, "HELD", 20)
    monkeypatch.setattr(source_terms, "CELLS", 50)
    found = source_terms.source_divergences(documents, least_documents=2, smoothing=1, top=3).collect()
    assert Counter(map(tuple, found)) == plain(rows, 2, 1, 3)


def test_large_counts_stay_exact():
    counts = np.array([10**15 - 7, 123_456_789_012_345, 0])
    total, terms = int(counts.sum()), 3
    expected = [1 + 10**9 * (int(c) + 5) // (total + 5 * terms) for c in counts]
    assert source_terms.probabilities(counts, total, terms, 5).tolist() == expected


def test_no_documents_and_job(spark, tmp_path):
    documents = table(spark)
    assert source_terms.source_divergences(documents.limit(0)).count() == 0
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.source_term_divergences(spark, str(tmp_path))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == plain([tuple(r)[:3] for r in documents.collect()])
