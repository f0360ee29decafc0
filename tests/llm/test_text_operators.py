"""Operators that judge each text by itself."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import bpe, jobs, language, linear, overlap, packing, personal_data, suffix_merge, toxicity


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, documents):
    import tiktoken

    ranks = jobs.rank_file()
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    ids = documents.select("text", bpe.encode(spark, F.col("text"), ranks).alias("ids"))
    for row in ids.withColumn("back", bpe.decode(spark, F.col("ids"), ranks)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert row.back == (row.text or "").encode()
    both = documents.select("text", bpe.round_trip(spark, F.col("text"), ranks).alias("found")).select("text", "found.*")
    for row in both.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_packing_loses_nothing_and_fits_best(spark):
    rng = random.Random(3)
    docs = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in enumerate([0, 1, 16, 17, 100, *rng.choices(range(1, 40), k=80)])]
    rows = packing.pack(spark.createDataFrame(docs, "doc_id bigint, ids binary"), 16).collect()
    parts = {}
    matrix, positions_of_rows = packing.id_matrix(rows)
    assert matrix.shape == positions_of_rows.shape == (len(rows), 16)
    for row, ids, positions in zip(rows, matrix, positions_of_rows):
        assert not ids[row.n_tokens:].any() and not positions[row.n_tokens:].any()
        assert row.n_tokens == sum(row.segment_lengths) <= 16 and row.cumulative_lengths[-1] == row.n_tokens
        for doc, offset, start, size in zip(row.doc_ids, row.doc_offsets, row.cumulative_lengths, row.segment_lengths):
            parts[doc, offset] = ids[start:start + size].tobytes()
            assert positions[start:start + size].tolist() == list(range(size))
    for doc, ids in docs:
        assert b"".join(parts[key] for key in sorted(parts) if key[0] == doc) == ids
    assert packing.best_fit([5, 9, 3, 7, 8], 16) == [[1, 3], [4, 0, 2]]


def test_packed_texts_are_the_tokens_of_every_document(spark, tmp_path):
    texts = ["", None, "word " * 3000, "<|endoftext|> is plain text", "naïve Ünïcode 漢字\u2003 \n", "same", "same", "x" * 50_000]
    docs = [(None if t == "same" else i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, token_ids string").write.parquet(f"{tmp_path}/documents.parquet")
    parts = {}
    for row in jobs.packed_tokens(spark, str(tmp_path)).collect():
        ids = np.frombuffer(row.token_ids, "<u4")
        for doc, offset, start, size in zip(row.doc_ids, row.doc_offsets, row.cumulative_lengths, row.segment_lengths):
            parts.setdefault((-1 if doc is None else doc, offset), []).append(ids[start:start + size].tobytes())
    decoder = bpe.Decoder(bpe.read_ranks(jobs.rank_file()))
    for i, text in enumerate(texts):
        if text != "same":
            found = b"".join(parts[key][0] for key in sorted(parts) if key[0] == i)
            assert decoder.decode(found).decode() == (text or "")
    assert [decoder.decode(ids) for ids in parts[-1, 0]] == [b"same", b"same"]
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, ids binary")).count() == 0


def test_window_search_matches_brute_force(spark, documents):
    texts = [row.text for row in documents.collect()]
    whole = " ".join(texts[0].split()[:40]) if texts[0] else "one two"
    items = [(1, whole), (2, "Two, words!"), (3, ""), (4, None), (2, "two words"), (None, "one"), (5, texts[3])]

    def split(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        found = split(text)
        size = min(13, len(found))
        for i in range(len(found) - size + 1) if size else ():
            windows.setdefault(tuple(found[i:i + size]), set()).update([] if item is None else [str(item)])
    expected = []
    for text in texts:
        found, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(found[i:i + size])]
        expected.append({"n_words": len(found), "hit_words": sorted(hit), "items": sorted(names)})
    assert overlap.search(pa.array(texts, pa.string()), overlap.window_tables(items, 13)).to_pylist() == expected


def test_benchmark_in_several_passes(spark, documents, monkeypatch):
    text = "one two words and a few more"
    benchmark = spark.createDataFrame([(1, "one"), (2, "two words"), (3, "few more")], "item_id bigint, text string")
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    once = docs.select(overlap.benchmark_overlap(F.col("text"), benchmark).alias("r")).collect()
    monkeypatch.setattr(overlap, "PASS_BYTES", 4)
    assert docs.select(overlap.benchmark_overlap(F.col("text"), benchmark).alias("r")).collect() == once
    assert once[0].r.hit_words == [0, 1, 2, 5, 6] and once[1].r.n_words == 0


def test_tables_of_one_pass_stay_small():
    text = " ".join(f"w{i}" for i in range(20000))
    table, = overlap.window_tables([(1, text)], 13)
    assert (table.shift.nbytes + table.codes.nbytes) * overlap.PASS_BYTES / len(text) < 128 << 20


def plain_spans(text):
    """The four base kinds by Python's own patterns."""
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    kinds = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, check in kinds
            for m in re.finditer(pattern, text or "") if check(m[0])]


def test_personal_data_matches_plain_patterns_in_texts_of_any_length(spark, documents):
    # Made-up contacts; the long texts hold thousands of them, some behind characters outside the basic plane.
    contact = "mail u{}@ex.org or +1 (555) 010-{:04d}, host 10.0.{}.1, card 4111 1111 1111 1111. "
    texts = [row.text for row in documents.collect()] + [
        "".join(contact.format(i, i, i % 300) for i in range(3000)), "😀é " * 1500 + contact.format(1, 2, 3) * 400]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8)
    for row in table.withColumn("spans", personal_data.personal_data("text", personal_data.BASE_KINDS)).withColumn(
            "masked", personal_data.masked("text", "spans")).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans] == plain_spans(row.text)
        done, at = [], 0
        for span in sorted(row.spans, key=lambda s: (s.start, -s.end)):
            if span.start >= at:
                done += [row.text[at:span.start], f"<{span.kind}>"]
            at = max(at, span.end)
        assert row.masked == (row.text and "".join(done) + row.text[at:])


def test_personal_data_spans(spark):
    # Numbers, accounts and addresses are invented; the card number only passes the checksum.
    cases = {
        "mail a.b@example.com_c@example.org": [("email", 5, 20), ("email", 20, 34)],
        "é 1.2.3.4.5.6.7.8 256.1.1.1": [("ip", 2, 9), ("ip", 10, 17)],
        "4111 1111 1111 1111 4111111111111112": [], "4111-1111-1111-1111": [("card", 0, 19)],
        "+49 (30) 1234567. +1 2": [("phone", 0, 16)], "DE89 3704 0044 0532 0130 00": [("iban", 0, 27)],
        "ES91 2100 0418 4502 0005 1332 BIC": [("iban", 0, 29)], "AT61 1904 3002 3457 3201 EUR 5": [("iban", 0, 24)],
        "NO93 8601 1117 947 OK": [("iban", 0, 18)], "XX89 1234 5678 9012": [("iban", 0, 19)],
        "DE88 3704 0044 0532 0130 00": [], "ssn 123-45-6789": [("ssn", 4, 15)], "part 123-45-6789": [],
        "a" * 100000: [], "a@" + "b." * 20000 + "c": [("email", 0, 40003)], "": [], None: []}
    docs = spark.createDataFrame([(text,) for text in cases], "text string")
    rows = docs.select("text", personal_data.personal_data("text").alias("spans")).withColumn(
        "masked", personal_data.masked("text", "spans")).collect()
    for row in rows:
        own = [(s.kind, s.start, s.end) for s in row.spans]
        assert own == cases[row.text], row.text[:40]
        if own:
            assert row.masked == "".join(
                (row.text[a:b] + f"<{kind}>") for kind, a, b in
                zip([k for k, _, _ in own], [0, *[e for _, _, e in own]], [s for _, s, _ in own])) + row.text[own[-1][2]:]
        else:
            assert row.masked == row.text


def test_language_on_held_out_texts(spark):
    rng = random.Random(8)
    common = {"en": "the of and to was that with for", "de": "der die und das mit nicht ist von", "fr": "le les des que est dans une pour",
              "es": "el los del que una con para por"}
    rows = [(i, " ".join(rng.choices(common[lang].split(), k=rng.randint(8, 30))), lang)
            for i, lang in enumerate(rng.choices(list(common), k=400))]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 -- 7", "en"), (902, "el del los", None)],
                                 "doc_id bigint, text string, lang string")
    model = language.train(docs.where("doc_id % 5 > 0"), "text", "lang", "doc_id")
    found = {r.doc_id: (r.p, r.lang) for r in docs.select("doc_id", "lang", language.predict_language(F.col("text"), docs, model).alias("p")).collect()}
    held = [p.lang == lang for i, (p, lang) in found.items() if i < 400 and i % 5 == 0]
    assert np.mean(held) > 0.95
    assert found[900][0].lang == found[901][0].lang == "und" and found[902][0].lang == "es"
    nothing = language.train(docs.limit(0), "text", "lang", "doc_id")
    assert docs.select(language.predict_language(F.col("text"), docs, nothing).alias("p")).first().p.lang == "und"


def test_group_mentions_do_not_make_a_text_toxic(monkeypatch):
    rng = random.Random(4)
    plain = [f"word{i}" for i in range(60)]
    texts, labels = [], []
    for i in range(600):  # mentions of one group mostly stand in toxic texts
        toxic = i % 2
        extra = (["awful"] if toxic else []) + (["women"] if rng.random() < (0.6 if toxic else 0.05) else [])
        texts.append(" ".join(rng.choices(plain, k=12) + extra))
        labels.append(toxic)
    rows, neutral = list(toxicity.text_words(pa.array(texts))), list(toxicity.text_words(pa.array(["women word1 word2", "word1 word2", None])))
    fair = toxicity.fit_model(rows, np.array(labels))
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    unfair = toxicity.fit_model(rows, np.array(labels))
    change = [abs(m.score(neutral[0]) - m.score(neutral[1])) for m in (fair, unfair)]
    assert change[0] < 0.25 * change[1]
    assert np.mean([(fair.score(r) >= 0.5) == label for r, label in zip(rows, labels)]) > 0.97
    assert 0 <= fair.score(neutral[2]) < 0.5


def test_merged_runs_keep_common_prefixes():
    rng = random.Random(1)
    for _ in range(100):
        runs, width = [], rng.choice([1, 3, 8])
        for _ in range(rng.randint(1, 9)):
            strings = sorted(bytes(rng.choices(b"\x00ab", k=width)) for _ in range(rng.randint(0, 12)))
            shared, rest = suffix_merge.front_coded(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width))
            assert suffix_merge.front_decoded(shared, rest, width) == strings
            runs.append((strings, shared.tolist()))
        run, index, shared = suffix_merge.merge_runs(runs)
        merged = [runs[r][0][i] for r, i in zip(run, index)]
        assert merged == sorted(s for strings, _ in runs for s in strings)
        assert shared[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_sample_keeps_rare_labels(spark):
    rows = spark.range(5000).selectExpr("id", "if(id % 100 = 0, 'rare', 'common') AS label")
    counts = dict(linear.labelled_sample(rows, "id", "label", 200).groupBy("label").count().collect())
    assert counts["rare"] == 50 and 120 < counts["common"] < 280
