"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import group_join, jobs


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def all_pairs(rows, size, percent):
    """(id, shingles, component) of each (id, text)."""
    sets = [shingles(text, size) for _, text in rows]
    ids = sorted({i for i, _ in rows if i is not None})
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    usable = [(i, s) for (i, _), s in zip(rows, sets) if s and i is not None]
    for k, (i, a) in enumerate(usable):
        for j, b in usable[:k]:
            if 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return Counter((i, len(s), None if i is None else top(i) if s else i) for (i, _), s in zip(rows, sets))


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: near copies of near copies, a passage in every third text, short texts, exact copies."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = [passage * (i % 3 == 0) + rng.choices(words, k=rng.randint(20, 120)) for i in range(150)]
    for i in range(150):
        base = list(texts[rng.randrange(8) if i % 2 else rng.randrange(len(texts))])
        for _ in range(rng.randint(0, 1 + len(base) // 40)):
            base[rng.randrange(len(base))] = rng.choice(words)
        texts.append(base)
    texts += [texts[3]] * 5 + [["short"], ["short"], ["two", "words"], ["a", "b", "c", "d", "e"]] * 2
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)


@pytest.mark.parametrize("group", [group_join.GROUP, 900])
def test_groups_match_all_pairs(spark, copies, monkeypatch, group):
    monkeypatch.setattr(group_join, "GROUP", group)  # small groups: copies are spread over many tasks
    rows = [tuple(r) for r in copies.collect()]
    for size, percent in ((5, 80), (2, 60)):
        found = group_join.similar_documents(copies, size=size, percent=percent).collect()
        assert Counter(map(tuple, found)) == all_pairs(rows, size, percent)


def test_odd_documents(spark, documents, no_documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert Counter(map(tuple, group_join.similar_documents(documents).collect())) == all_pairs(rows, 5, 80)
    assert group_join.similar_documents(no_documents).count() == 0


def test_common_shingles_come_last_and_similar_sets_meet(monkeypatch):
    rng = np.random.default_rng(3)
    for _ in range(300):
        base = np.unique(rng.integers(0, 2**64, rng.integers(1, 60), dtype=np.uint64))
        other = np.unique(np.concatenate([base[rng.random(len(base)) < 0.9], rng.integers(0, 2**64, 3, dtype=np.uint64)]))
        common = np.unique((base[::2] >> np.uint64(32)).astype(np.uint32))
        shared = len(np.intersect1d(base, other))
        if 100 * shared >= 80 * (len(base) + len(other) - shared):
            heads = [group_join.first_shingles(s, common, 80) for s in (base, other)]
            assert len(np.intersect1d(*heads)) >= max(group_join.met(len(s), 80) for s in (base, other))


def test_job_names_columns(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.similar_document_groups(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == all_pairs([(r.doc_id, r.text) for r in documents.collect()], 5, 80)
