"""Language identification in two steps: the family first, then the language in it.

One linear support vector machine per family tells families apart; within a family
one machine for each pair of languages votes. Features are the frequencies of byte
trigrams over letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import linear
from ledgerline.llm.text import LOWER, byte_class, runs

#: Families of closely related languages; a language that isn't listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "bg", "pl", "cs", "sk", "sl", "hr", "sr", "mk"),
}
UNDETERMINED = "und"
#: Hashed trigram features, and labelled texts per language that the machines learn from.
FEATURES, SAMPLE_PER_LANGUAGE = 4096, 500

_LETTERS = byte_class(bytes([*range(0x61), *range(0x7B, 0x80)]))


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit vectors of square-rooted trigram frequencies, in runs of whole texts."""
    for _, offsets, data in runs(texts, most=256):
        data = LOWER[data]
        data = np.where(_LETTERS[data], data, np.uint8(32)).astype(np.uint32)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        code = np.zeros(len(data), np.int64)
        if len(data) > 2:
            mixed = data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            # A trigram belongs to a text if it ends there; blanks alone say nothing.
            full = (owner[2:] == owner[:-2]) & ((data[:-2] != 32) | (data[1:-1] != 32))
            code = (owner[2:] * FEATURES + (mixed >> np.uint32(20)))[full]
        counts = np.bincount(code, minlength=(len(offsets) - 1) * FEATURES).reshape(-1, FEATURES)
        rows = np.sqrt(counts, dtype=np.float32)
        yield rows / np.maximum(1e-9, np.sqrt(counts.sum(1, dtype=np.float32)))[:, None]


@dataclass
class LanguageModel:
    """Machines of the families, in order, and of the language pairs within each."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: list[dict[tuple[int, int], np.ndarray]]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a confidence from 0 to 1."""
        margins = rows @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
        chosen = margins.argmax(1)
        confidence = _squash(margins.max(1))
        names = np.empty(len(rows), object)
        for family, languages in enumerate(self.families):
            own = np.flatnonzero(chosen == family)
            votes = np.zeros((len(own), len(languages)))
            for (a, b), weights in self.pairs[family].items():
                margin = rows[own] @ weights[:-1] + weights[-1]
                # Whole votes decide; the squashed margins break ties between them.
                votes[:, a] += (margin > 0) + 1e-3 * _squash(margin)
                votes[:, b] += (margin <= 0) + 1e-3 * _squash(-margin)
            best = votes.argmax(1)
            names[own] = np.array(languages, object)[best]
            if len(languages) > 1:
                confidence[own] *= votes.max(1) / (len(languages) - 1) / 1.001
        return names, np.clip(confidence, 0, 1)


def _squash(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -10, 10)))


def train(labelled: DataFrame, text: str, lang: str, key: str,
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` whole texts of each language, chosen by hash.

    Rows without text or language are left out. Features are counted on the
    executors; the driver gets one vector for each sampled text.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = linear.labelled_sample(rows, "key", "lang", per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [row.astype(np.float16).tobytes() for part in features(batch.column(0)) for row in part]
            yield pa.record_batch([pa.array(vectors, pa.binary()), batch.column(1)], names=["vector", "lang"])

    found = sample.select("text", "lang").mapInArrow(counted, "vector binary, lang string").toArrow()
    langs = np.array(found.column("lang").to_pylist(), object)
    data = np.frombuffer(b"".join(found.column("vector").to_pylist()), np.float16)
    data = data.reshape(-1, FEATURES).astype(np.float32)
    order = np.lexsort([data[:, 0], langs.astype(str)])  # the same sums whatever order rows came in
    return fit_model(data[order], langs[order])


def fit_model(data: np.ndarray, langs: np.ndarray) -> LanguageModel:
    known = sorted(set(langs))
    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for lang in known:
        groups.setdefault(family_of.get(lang, lang), []).append(lang)
    families = [groups[name] for name in sorted(groups)]
    by_family = [_machine(data, np.isin(langs, members)) for members in families[:-1 if len(families) == 2 else None]]
    if len(families) == 2:
        by_family.append(-by_family[0])
    pairs = []
    for members in families:
        pairs.append({})
        for a, b in combinations(range(len(members)), 2):
            own = np.isin(langs, [members[a], members[b]])
            pairs[-1][a, b] = _machine(data[own], langs[own] == members[a])
    return LanguageModel(families, np.array(by_family, np.float32).reshape(-1, FEATURES + 1), pairs)


def _machine(data: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A linear support vector machine; one class alone always wins."""
    if inside.all():
        return np.append(np.zeros(FEATURES, np.float32), np.float32(1))
    return linear.fit(data, np.where(inside, 1, -1).astype(np.float32), steps=150)


def predict_language(text: Column, documents: DataFrame, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of each whole text.

    Null texts, texts without a letter, and every text if the model has learned no
    language, are ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for rows in features(texts):
                found = shared.value.predict(rows)
                names += found[0].tolist()
                scores += found[1].tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.families:
        return nothing
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), predict(text)).otherwise(nothing)
