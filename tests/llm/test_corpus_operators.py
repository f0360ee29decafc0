"""Operators that look at the whole corpus, against brute-force versions on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import context_tree, inner_product, near_duplicates, repeats


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_near_duplicates_match_all_pairs(documents):
    for size, percent in ((3, 85), (5, 80)):
        rows = near_duplicates.near_duplicate_groups(documents, size=size, percent=percent).collect()
        texts = [(r.doc_id, r.text) for r in documents.collect()]
        sets = [frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if (w := space_words(t)) else frozenset()
                for _, t in texts]
        group = {i: i for i, _ in texts if i is not None}
        for _ in texts:
            for (i, _), a in zip(texts, sets):
                for (j, _), b in zip(texts, sets):
                    if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                        group[i] = group[j] = min(group[i], group[j])
        expected = Counter((i, len(s), group.get(i)) for (i, _), s in zip(texts, sets))
        assert Counter((r.id, r.n_shingles, r.component) for r in rows) == expected


def test_chunks_of_a_cluster_are_compared_with_each_other(documents, monkeypatch):
    whole = {(r.id, r.component) for r in near_duplicates.near_duplicate_groups(documents, size=3, percent=85).collect()}
    monkeypatch.setattr(near_duplicates, "CHUNK", 2)
    parts = {(r.id, r.component) for r in near_duplicates.near_duplicate_groups(documents, size=3, percent=85).collect()}
    assert parts == whole


def test_repeats_match_brute_force(documents):
    rows = repeats.remove_repeats(documents, F.col("doc_id"), F.col("text")).collect()
    seen, kept = defaultdict(lambda: (2**63, 0)), []
    texts = [(r.doc_id if r.doc_id is not None else 2**63 - 1, (r.text or "").encode()) for r in documents.collect()]
    for i, data in texts:
        for start in range(len(data) - 99):
            seen[data[start:start + 100]] = min(seen[data[start:start + 100]], (i, start))
    for i, data in texts:
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if seen[data[start:start + 100]] < (i, start):
                gone[start:start + 100] = True
        kept.append((i, len(data), bytes(b for b, g in zip(data, gone) if not g)))
    assert Counter((r.id if r.id is not None else 2**63 - 1, r.n_bytes, bytes(r.kept)) for r in rows) == Counter(kept)
    assert all(r.n_bytes - len(r.kept) == sum(r.ends) - sum(r.starts) for r in rows)


def test_windows_of_common_anchors_give_the_same_repeats(documents, monkeypatch):
    def cut():
        rows = repeats.remove_repeats(documents, F.col("doc_id"), F.col("text")).collect()
        return Counter((r.id, r.n_bytes, bytes(r.kept), tuple(r.starts), tuple(r.ends)) for r in rows)

    whole = cut()
    for most in (1, 3):
        monkeypatch.setattr(repeats, "COMMON", most)
        assert cut() == whole


def test_a_common_passage_is_spread_over_the_shards():
    rng = np.random.default_rng(6)
    line = "the same line of about ninety bytes stands in each of these texts, with other words around it"
    around = ["".join(map(chr, rng.integers(97, 123, 160))) for _ in range(400)]
    texts = [a[:80] + line + a[80:] for a in around]
    group = pa.table({"text": texts, "row": range(400), "order": range(400), "block": [0] * 400})
    hashes = np.concatenate([repeats.anchors(np.array([0, len(t)]), np.frombuffer(t.encode(), np.uint8))[0] for t in texts])
    keys, counts = np.unique(hashes, return_counts=True)
    dealt = repeats.sorted_runs(group, keys[:0], keys[counts > 100], 8).to_pylist()
    sizes = [sum(len(v) for v in row.values() if isinstance(v, bytes)) for row in dealt]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


def test_scores_follow_word_counts_and_add_up_to_one(documents):
    learn = F.col("doc_id") % 3 != 0
    rows = {(r.id, r.n_tokens): r for r in context_tree.score_texts(documents, F.col("doc_id"), F.col("text"), learn).collect()}
    counts = Counter()
    texts = [(r.doc_id, space_words(r.text) + [None]) for r in documents.collect()]
    for i, tokens in texts:
        if i is not None and i % 3:
            counts.update(tokens)
    total, distinct = sum(counts.values()), len(counts)
    for i, tokens in texts:
        row = rows[i, len(tokens)]
        assert (row.n_known, row.train_tokens) == (sum(counts[t] > 0 for t in tokens), total)
        assert abs(row.base_score - sum(np.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)) < 1e-6
        assert row.score < 0
    keys = np.array([0x616263646500, 0x616263646561], np.uint64)
    every = np.arange(256, dtype=np.uint64) | np.uint64(0x616263646500)
    asked, number = context_tree.counted(np.concatenate([keys, every]), np.repeat([3, 0], [2, 256]))
    tree = context_tree.levels(asked, number, 5, 0)
    assert abs((10 ** context_tree.probabilities(every, 5, tree)).sum() - 1) < 1e-5


def test_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (700, 24)) * rng.integers(1, 4, (700, 1))
    vectors[100:400] = vectors[99]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist()), (None, [1] * 24), (800, None), (801, [None] * 24)]
    table = spark.createDataFrame(rows, "id bigint, vector array<bigint>").repartition(4)
    found = inner_product.top_inner_products(table, table.where("id % 50 = 0"), 5).collect()
    expected = set()
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort([np.arange(700), -scores]) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected


def test_empty_tables(no_documents, spark):
    key, text = F.col("doc_id"), F.col("text")
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0
    assert repeats.remove_repeats(no_documents, key, text).count() == 0
    assert context_tree.score_texts(no_documents, key, text, F.lit(True)).count() == 0
    none = spark.createDataFrame([], "id bigint, vector array<bigint>")
    assert inner_product.top_inner_products(none, none, 5).count() == 0
