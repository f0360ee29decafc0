"""Linked tokens of two tokenizers against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs, token_alignment
from ledgerline.llm.perfect_hash import PerfectHash

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (FIRST, SECOND)]


def plain(texts, files):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, alignment) of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    table = {chr(c): bytes([b]) for c, b in token_alignment.byte_characters().items()}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        raw_a = [b"".join(table[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [piece(i) for i in b]
        if b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            return []
        ends_a, ends_b = np.cumsum([len(r) for r in raw_a]).tolist(), np.cumsum([len(r) for r in raw_b]).tolist()
        out, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            out.append((a[i:k], b[j:m]))
            i, j = k, m
        return out

    found = [groups(t) for t in texts]
    links = [Counter((x, y) for a, b in one for x in a for y in b) for one in found]
    count = Counter(pair for one in links for pair in one)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(sum(len(a) for a, _ in one), sum(len(b) for _, b in one), len(one), sum(pairs.values()),
             sum(n for p, n in pairs.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in pairs.items()),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in one)) for one, pairs in zip(found, links)]


# Made-up texts with white space, scripts and characters that the tokenizers cut differently.
ODD = [" ", "  ", "a ", " a", "a  b", "a\n b", "a\n  b\t c", "a\x1c b", "tab\tend\n", "<|endoftext|> and <s> </s> <0x41>", "has ▁ in it",
       "12345 + 67,890.12", "漢字かな交じり文 と ελληνικά", "🙂🙃 👩‍👩‍👧 é é", " no-break 　wide", "don't we'll I'M", "x" * 3000, "ab" * 5000,
       "\u0000 nul \x7f", "https://example.org/a?b=c&d=%20", " ", None, "", "same text", "same text"]


def test_alignment_matches_whole_texts(spark, documents, files):
    texts = ODD + [r.text for r in documents.collect()]
    table = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(3)
    rows = token_alignment.align_tokens(table, F.col("id"), F.col("text"), *files).collect()
    expected = plain(texts, files)
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == expected[row.id], repr(texts[row.id])[:80]


def test_no_documents_no_rows(no_documents, files):
    assert token_alignment.align_tokens(no_documents, F.col("doc_id"), F.col("text"), *files).count() == 0


def test_perfect_hash_numbers_keys_without_gaps():
    for count in (0, 1, 2, 1000, 100_000):
        keys = np.unique(np.random.default_rng(count).integers(0, 2**63, count, dtype=np.uint64))
        assert np.array_equal(np.sort(PerfectHash(keys)(keys)), np.arange(len(keys)))


def test_highest_counts_of_an_id_with_ties():
    pair = lambda a, b: a << 32 | b
    asked = [np.array([pair(1, 1), pair(1, 2), pair(2, 9)], np.uint64), np.array([pair(1, 2), pair(1, 3)], np.uint64)]
    counts = [np.array([3, 1, 5], np.uint32), np.array([2, 1], np.uint32)]
    keys, values = token_alignment.pair_values(asked, counts)
    assert dict(zip(keys.tolist(), values.tolist())) == {pair(1, 1): 7, pair(1, 2): 7, pair(1, 3): 2, pair(2, 9): 11}


def test_job_returns_digests(spark, documents, files, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.token_alignments(spark, str(tmp_path)).collect()
    texts = [r.text for r in documents.collect()]
    expected = Counter((*row[:6], hashlib.sha256(row[6].encode()).hexdigest() if row[6] else "") for row in plain(texts, files))
    assert Counter(tuple(r)[1:] for r in rows) == expected
