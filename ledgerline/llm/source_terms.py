"""How the sources of a language differ in their words.

Each task folds whole documents into a stripe per language and term: the documents and the
occurrences in each source. Stripes leave the task when they fill its memory and meet by
term in a shuffle. From the merged stripes alone follow the divergence of any two sources
and the terms that stand out in one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: ASCII letters, in lower case, and everything beyond ASCII.
TERM = re.compile(rb"[^\x00-\x60\x7B-\x7F]+")
#: Entries (term and source) that a task holds before it passes its stripes on.
HELD = 300_000
#: Terms times sources that one task compares at a time.
CELLS = 2_000_000
#: A document in the numbers of a stripe; occurrences in one task stay below.
DOCUMENT = 1 << 32
#: Stands for a document's group itself.
NO_TERM = b""
#: Probabilities are whole numbers of this part.
ONE = 10**9

STRIPES = "lang string, term binary, source string, documents bigint, occurrences bigint"
DIVERGENCES = "lang string, source string, part string, item string, value bigint"


class Stripes:
    """Documents and occurrences by language, term and source, both in one number."""

    def __init__(self):
        self.held: defaultdict[str, dict[bytes, dict[str, int]]] = defaultdict(dict)
        self.entries = 0

    def add(self, lang: str, source: str, text: bytes) -> None:
        held, before = self.held[lang], self.entries
        terms = Counter(TERM.findall(text.lower()))
        terms[NO_TERM] = 0  # so that a group without terms is known, too
        for term, occurrences in terms.items():
            stripe = held.get(term)
            if stripe is None:
                held[term] = {source: DOCUMENT + occurrences}
                before += 1
            elif source in stripe:
                stripe[source] += DOCUMENT + occurrences
            else:
                stripe[source] = DOCUMENT + occurrences
                before += 1
        self.entries = before

    def passed_on(self) -> Iterator[pa.RecordBatch]:
        for lang, stripes in self.held.items():
            each = np.repeat(np.arange(len(stripes)), [len(stripe) for stripe in stripes.values()])
            numbers = np.fromiter(chain.from_iterable(map(dict.values, stripes.values())), np.int64, len(each))
            terms = pa.array([term or None for term in stripes], pa.binary()).take(pa.array(each))
            yield pa.record_batch(
                [pa.repeat(lang, len(each)), terms, pa.array(list(chain.from_iterable(stripes.values())), pa.string()),
                 pa.array(numbers // DOCUMENT), pa.array(numbers % DOCUMENT)],
                names=["lang", "term", "source", "documents", "occurrences"])
        self.held.clear()
        self.entries = 0


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of (lang, source, text) rows."""
    stripes = Stripes()
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            stripes.add(lang, source, text)
            if stripes.entries >= HELD:
                yield from stripes.passed_on()
    if stripes.entries:
        yield from stripes.passed_on()


def probabilities(counts: np.ndarray, total: np.ndarray | int, terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(ONE * (count + smoothing) / (total + smoothing * terms)), exact in 64 bits."""
    left, whole = counts + smoothing, np.asarray(total) + smoothing * terms
    out = np.zeros_like(left)
    for _ in range(3):  # three digits at a time
        left = left * 1000
        out = out * 1000 + left // whole
        left = left % whole
    return out + 1


def divergences(stripes: pa.Table, groups: pa.Table, smoothing: int, top: int) -> pa.Table:
    """Of some terms of a language: the summed difference of each pair of its sources, and the
    ``top`` terms of each source that are likelier there than in the language."""
    lang, terms_kept = groups.column("in_lang")[0].as_py(), groups.column("terms")[0].as_py()
    groups = groups.sort_by("source")
    sources, totals = groups.column("source").to_pylist(), groups.column("total").to_numpy()
    terms = pc.unique(stripes.column("term"))
    terms = terms.take(pc.sort_indices(terms))
    counts = np.zeros((len(terms), len(sources)), np.int64)
    row = pc.index_in(stripes.column("term"), terms).to_numpy()
    column = pc.index_in(stripes.column("source"), groups.column("source").combine_chunks()).to_numpy()
    counts[row, column] = stripes.column("occurrences").to_numpy()
    share = probabilities(counts, totals, terms_kept, smoothing)
    usual = probabilities(counts.sum(axis=1), totals.sum(), terms_kept, smoothing)
    names = [term.decode() for term in terms.to_pylist()]
    rows = []
    for i, source in enumerate(sources):
        apart = np.abs(share - share[:, i:i + 1]).sum(axis=0)
        rows += [(lang, source, "pair", other, int(value)) for other, value in zip(sources, apart) if other != source]
        above = share[:, i] - usual
        likelier = np.flatnonzero((counts[:, i] > 0) & (above > 0))
        best = likelier[np.argsort(-above[likelier], kind="stable")[:top]]
        rows += [(lang, source, "term", names[t], int(above[t])) for t in best]
    kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
    columns = zip(*rows) if rows else [[]] * 5
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["lang", "source", "part", "item", "value"])


def source_divergences(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                       least_documents: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A language keeps the terms that ``least_documents`` of its documents hold. Part ``pair``
    names each other source and how far their term probabilities differ in sum; part ``term``
    the ``top`` kept terms by how much likelier they are in the source than in the whole
    language. Probabilities are whole billionths, smoothed by ``smoothing`` occurrences of each
    term; all sums are exact. Rank runs from 1, higher values first, equal ones by item. Null
    text, language and source count as empty; repeated rows count each. Terms are whole words
    of any length. The result has a row for each pair of sources of a language.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source, text)]
    rows = documents.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))
    by_term = Window.partitionBy("lang", "term")
    merged = rows.mapInArrow(fold, STRIPES).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    kept = merged.withColumns({"all": F.sum("documents").over(by_term), "first": F.min("source").over(by_term)}).where(
        (F.col("all") >= least_documents) | F.col("term").isNull()).select(
        "lang", "term", "source", "occurrences", (F.col("first") == F.col("source")).alias("leads")).checkpoint()

    groups = kept.groupBy("lang", "source").agg(
        F.sum("occurrences").alias("total"), F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("leads"))
    langs = groups.groupBy("lang").agg(F.sum("leads").alias("terms"), F.count("*").alias("sources")).select(
        "lang", "terms", F.ceil((F.col("terms") * F.col("sources") + 1) / CELLS).cast("int").alias("parts"))
    stripes = kept.where("term IS NOT NULL").join(langs, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("share"), "term", "source", "occurrences")
    totals = groups.join(langs, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("share"), "source", "total", "terms").toDF(
        "in_lang", "in_share", "source", "total", "terms")

    def compare(some: pa.Table, whole: pa.Table) -> pa.Table:
        return divergences(some, whole, smoothing, top)

    found = stripes.groupBy("lang", "share").cogroup(totals.groupBy("in_lang", "in_share")).applyInArrow(compare, DIVERGENCES)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn(
        "rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
