"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic model over the words of a text learns from labelled texts. For each of
them that mentions a group, the mention is also swapped for the other groups and for
neutral words; score changes between the versions are penalised, so the mention
itself carries no weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import linear
from ledgerline.llm.text import LOWER, byte_class, prefix_hashes, runs, span_hashes, spans_of

#: Words that name groups of people, and neutral words, that may stand for each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer", "human"),
    ("black", "white", "asian", "latino", "african", "arab", "european", "american", "local"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists", "believers"),
    ("immigrant", "refugee", "foreigner", "citizen", "neighbour"),
    ("immigrants", "refugees", "foreigners", "citizens", "neighbours"),
    ("blind", "deaf", "disabled", "elderly", "young", "old"),
)
#: Labelled texts of each class to learn from; words to weigh; texts a word must occur in.
SAMPLE_PER_LABEL, VOCABULARY, LEAST_TEXTS = 3000, 500, 4
#: Strength of the penalty on score changes between swapped versions.
SWAP_PENALTY = 10.0

_WORD = byte_class(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def text_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the distinct lower-cased words of each text."""
    for _, offsets, data in runs(texts):
        data = LOWER[data]
        starts, ends = spans_of(_WORD[data], offsets)
        codes = span_hashes(prefix_hashes(data), starts, ends)
        first = np.searchsorted(starts, offsets)
        for low, high in zip(first, first[1:]):
            yield np.unique(codes[low:high])


def _codes(words: tuple[str, ...]) -> np.ndarray:
    return np.array([next(text_words(pa.array([word])))[0] for word in words], np.uint64)


@dataclass
class ToxicityModel:
    """Word hashes in ascending order with their weights."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, codes: np.ndarray) -> float:
        """Likelihood from 0 to 1 that a text with these distinct words is toxic."""
        total = self.intercept
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
            total += float(self.weights[at[self.words[at] == codes]].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def train(labelled: DataFrame, text: str, label: str, key: str,
          per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on about ``per_label`` whole texts of each class, chosen by hash.

    Rows without a label of 0 or 1 are left out; a null text has no words. If only one
    class occurs, every text gets the share of that class.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = linear.labelled_sample(rows.where(F.col("label").isin(0, 1)), "key", "label", per_label)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([codes.tobytes() for codes in text_words(batch.column(0))], pa.binary())
            yield pa.record_batch([words, batch.column(1)], names=["words", "label"])

    found = sample.select("text", "label").mapInArrow(hashed, "words binary, label int").toArrow()
    texts = sorted(zip(found.column("words").to_pylist(), found.column("label").to_pylist()))
    return fit_model([np.frombuffer(words, np.uint64) for words, _ in texts],
                     np.array([label for _, label in texts], np.int64))


def fit_model(texts: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    if len(set(toxic.tolist())) < 2:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column = np.unique(np.concatenate(texts), return_inverse=True)
    inside = np.bincount(column, weights=toxic[owner], minlength=len(words))
    total = np.bincount(column, minlength=len(words))
    # The words whose share of toxic texts differs most clearly from the share of all texts.
    share = toxic.mean()
    surprise = (inside - total * share) ** 2 / (total * share * (1 - share))
    surprise[total < LEAST_TEXTS] = 0
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:VOCABULARY])
    chosen = chosen[surprise[chosen] > 0]
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    data = np.zeros((len(texts), len(chosen)), np.float32)
    known = place[column] >= 0
    data[owner[known], place[column[known]]] = 1
    changes = swapped(data, words[chosen])
    weights = linear.fit(data, np.where(toxic == 1, 1.0, -1.0), linear.logistic, l2=1e-4, steps=300,
                         differences=changes, penalty=SWAP_PENALTY)
    return ToxicityModel(words[chosen], weights[:-1], float(weights[-1]))


def swapped(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Feature changes from replacing each group mention in each text by its alternatives."""
    changes = []
    for group in IDENTITY_TERMS:
        place = {code: int(np.searchsorted(words, code)) for code in _codes(group)}
        column = [i if i < len(words) and words[i] == code else None for code, i in place.items()]
        for own in [i for i in column if i is not None]:
            for row in data[data[:, own] > 0]:
                for other in column:
                    if other != own:
                        change = np.zeros(len(words), np.float32)
                        change[own] = -1
                        if other is not None:
                            change[other] = 1 - row[other]
                        changes.append(change)
    return np.unique(np.array(changes), axis=0) if changes else np.zeros((0, len(words)), np.float32)


def toxicity(text: Column, documents: DataFrame, model: ToxicityModel) -> Column:
    """The score of each whole text; null and empty texts get the score of no words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(codes) for codes in text_words(texts)], pa.float64())

    return score(text)
