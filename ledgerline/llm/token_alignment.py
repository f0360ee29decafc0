"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Both tokenizers encode each text; wherever a token of either ends at the same byte, the
text is cut into groups, and all tokens of a group are linked with each other. How many
documents link a pair of ids is counted corpus-wide: the distinct pairs of a shard are
numbered by a minimal perfect hash, every block of documents adds a dense vector of counts
in that order, and a second pass aligns the documents again and looks the counts up.

No token of either tokenizer runs from a word into a following space. So texts are cut
there, each distinct cut of a block is encoded and aligned once, and a document's figures
are those of its cuts, put together.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import blocks
from ledgerline.llm.bpe import SPLIT_PATTERN, share_vocabulary
from ledgerline.llm.perfect_hash import PerfectHash
from ledgerline.llm.text import counted

#: White space that starts with a space, then everything before the next such place.
CUT = re.compile(r"\s+\S*(?:[^\S ]\s*\S*)*")
SPACE_PIECE = "▁"
#: Texts with a UTF-8 byte from here on (U+0340 and up) are left to the vocabulary's own tokenizer.
RARER = 0xCD
#: Last bytes of white space below that.
SPACE_ENDS = [0x85, 0xA0]
#: A space after other white space, where a text isn't simply cut at each space.
WIDE_SPACE = re.compile(r"\s ")
#: Cuts that are encoded in one call, and those of whole texts whose links are held at a time.
AT_ONCE, HELD = 8192, 200_000
#: Text that a task aligns at a time.
BLOCK_BYTES = 6 << 20


def byte_characters() -> dict[int, int]:
    """The byte of each character in a byte-level vocabulary: printable ones stand for
    themselves, the others follow from U+0100 in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {0x100 + i: byte for i, byte in enumerate(others)}


class Encoders:
    """The two tokenizers, and the bytes that each of their tokens stands for.

    Most cuts go through a faster encoder over the same vocabulary, which merges any two
    tokens that form a third, lowest rank first. The vocabulary's own tokenizer only merges
    the pairs that it lists. Both agree where each token of a result grows from listed pairs
    alone; a cut with any other token is encoded again.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(byte_level_file)
        self.exact.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        table = byte_characters()
        with open(byte_level_file, encoding="utf-8") as file:
            vocabulary = json.load(file)

        def raw(token: str) -> bytes:
            return token.translate(table).encode("latin-1")

        added = {token["id"] for token in vocabulary["added_tokens"]}
        ranks = {raw(token): i for token, i in vocabulary["model"]["vocab"].items() if i not in added}
        listed = {tuple(map(raw, pair if isinstance(pair, list) else pair.split(" "))) for pair in vocabulary["model"]["merges"]}
        self.fast = Encoding("cuts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        size = self.exact.get_vocab_size()
        self.first_bytes = np.full(size, b"", object)
        self.agreed = np.zeros(size, bool)
        for token, i in ranks.items():
            self.first_bytes[i] = token
            self.agreed[i] = _from_listed_pairs(token, ranks, listed)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE_PIECE in piece.lstrip(SPACE_PIECE) for piece in pieces):
            raise ValueError("the piece vocabulary has tokens that run over a space")
        self.second_bytes = np.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE_PIECE, " ").encode()
                                      for i, p in enumerate(pieces)], object)
        self.first_sizes, self.second_sizes = (np.fromiter(map(len, t), np.int64) for t in (self.first_bytes, self.second_bytes))
        #: Ids as text, followed by what may stand behind them.
        self.id_forms = {mark: np.array([f"{i}{mark}" for i in range(max(size, len(pieces)))], object) for mark in ",|;\n"}

    def encode_first(self, cuts: list[str], raw: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the byte-level tokenizer and how many each cut has; ``raw`` are the cuts' bytes."""
        number = np.zeros(len(cuts), np.int64)
        if not len(cuts):
            return number, number
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        # Cuts that end in white space would run into the next; rarer scripts may be split differently.
        joined = (np.maximum.reduceat(data, ends - sizes) < RARER) & (data[ends - 1] > 32) & ~np.isin(data[ends - 1], SPACE_ENDS)
        at = np.flatnonzero(joined)
        ids = self.fast.encode_to_numpy("".join([cuts[i] for i in at.tolist()])).astype(np.int64)
        bounds = np.searchsorted(np.cumsum(self.first_sizes[ids]), np.cumsum(sizes[at]), "right")
        number[at] = np.diff(bounds, prepend=0)
        doubtful = np.repeat(at, number[at])[~self.agreed[ids]]
        again = np.unique(np.concatenate([np.flatnonzero(~joined), doubtful]))
        if not len(again):
            return ids, number
        found = [e.ids for e in self.exact.encode_batch_fast([cuts[i] for i in again], add_special_tokens=False)]
        redone = np.zeros(len(cuts), bool)
        redone[again] = True
        ids = ids[~np.repeat(redone, number)]
        number[again] = 0
        before = np.cumsum(number)[again]
        sizes_again = np.fromiter(map(len, found), np.int64)
        number[again] = sizes_again
        return np.insert(ids, np.repeat(before, sizes_again), np.fromiter(chain.from_iterable(found), np.int64)), number

    def encode_second(self, cuts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for the piece tokenizer, which adds the leading space itself."""
        alone = [self.second.piece_to_id(SPACE_PIECE)]
        found = []
        for start in range(0, len(cuts), AT_ONCE):
            part = cuts[start:start + AT_ONCE]
            ids = self.second.encode([cut[1:] for cut in part], num_threads=1)
            ids = [own or alone if cut == " " else own for own, cut in zip(ids, part)]
            found.append((np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(map(len, ids), np.int64)))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _from_listed_pairs(token: bytes, ranks: dict[bytes, int], listed: set[tuple[bytes, bytes]]) -> bool:
    """Whether merging any two parts, lowest rank first, makes the token from listed pairs alone."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks) or (parts[i], parts[i + 1]) not in listed:
            return False
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return True


@lru_cache(maxsize=1)
def _encoders(byte_level_name: str, piece_name: str) -> Encoders:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return Encoders(SparkFiles.get(byte_level_name), SparkFiles.get(piece_name))


def _crossed(group_a: np.ndarray, group_b: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with equal group; both columns ascend."""
    number = np.bincount(group_b, minlength=groups)
    begin = np.cumsum(number) - number
    times = number[group_a]
    left = np.repeat(np.arange(len(group_a)), times)
    within = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    return left, begin[group_a[left]] + within


def _reproduced(tokens: np.ndarray, ends: np.ndarray, number: np.ndarray, raw: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Which texts their tokens put together again; ``ends`` are the tokens' ends in bytes."""
    last = np.cumsum(number)
    if (number > 0).all() and np.array_equal(ends[last - 1], np.cumsum(sizes)) and b"".join(tokens.tolist()) == b"".join(raw):
        return np.ones(len(raw), bool)
    bounds = [0, *last.tolist()]
    return np.array([b"".join(tokens[i:j]) == text for i, j, text in zip(bounds, bounds[1:], raw)], bool)


def _forms(ids: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, cut_of: np.ndarray, cuts: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` of each cut: ids of both sides, group by group."""
    groups = len(cut_of)
    if not groups:
        return [""] * cuts
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[np.cumsum(in_a) - 1] = last_b[np.cumsum(in_b) - 1] = True
    last_of_cut = np.append(cut_of[1:] != cut_of[:-1], True)
    parts = np.empty(len(a) + len(b), object)
    parts[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = np.where(last_a, ids["|"][a], ids[","][a])
    parts[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = np.where(
        last_b, np.where(last_of_cut[group_b], ids["\n"][b], ids[";"][b]), ids[","][b])
    forms = [""] * cuts
    for cut, form in zip(cut_of[last_of_cut].tolist(), "".join(parts.tolist()).split("\n")):
        forms[cut] = form
    return forms


class AlignedCuts:
    """Alignment of distinct cuts: per cut its numbers of tokens and groups and its links, as
    positions in ``pairs`` with how often they occur; ``forms()`` writes each as text.

    Where tokens repeat within a group, their links are counted, not listed, so a long
    stretch without a common end costs the product of its distinct ids.
    """

    def __init__(self, encoders: Encoders, cuts: list[str]):
        raw = [cut.encode() for cut in cuts]
        sizes = np.fromiter(map(len, raw), np.int64, len(cuts))
        a, self.n_first = encoders.encode_first(cuts, raw, sizes)
        b, self.n_second = encoders.encode_second(cuts)
        end_a, end_b = np.cumsum(encoders.first_sizes[a]), np.cumsum(encoders.second_sizes[b])
        self.same = _reproduced(encoders.first_bytes[a], end_a, self.n_first, raw, sizes) & _reproduced(
            encoders.second_bytes[b], end_b, self.n_second, raw, sizes)
        if not self.same.all():
            a, b = a[np.repeat(self.same, self.n_first)], b[np.repeat(self.same, self.n_second)]
            self.n_first, self.n_second, sizes = (n * self.same for n in (self.n_first, self.n_second, sizes))
            end_a, end_b = np.cumsum(encoders.first_sizes[a]), np.cumsum(encoders.second_sizes[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        cut_of = np.searchsorted(np.cumsum(sizes), common)  # cuts without tokens share their end with the one before
        self.n_groups = np.bincount(cut_of, minlength=len(cuts))
        self.forms = partial(_forms, encoders.id_forms, a, b, group_a, group_b, cut_of, len(cuts))
        seen_a, times_a = counted(group_a << 20 | a)
        seen_b, times_b = counted(group_b << 20 | b)
        left, right = _crossed(seen_a >> 20, seen_b >> 20, len(common))
        ids = (1 << 20) - 1
        keys = ((seen_a[left] & ids) << 32 | (seen_b[right] & ids)).astype(np.uint64)
        self.pairs, self.link_pair = np.unique(keys, return_inverse=True)
        self.link_times = times_a[left] * times_b[right]
        self.link_cut = cut_of[seen_a[left] >> 20]

    def per_cut(self, values: np.ndarray) -> np.ndarray:
        """Sum over the links of each cut of a value per pair."""
        sums = np.zeros(len(self.same), np.int64)
        np.add.at(sums, self.link_cut, values[self.link_pair] * self.link_times)
        return sums


def _cut(text: str) -> list[str]:
    """The cuts of a text with a space before it, each without its own leading space."""
    if not text:
        return []
    spaced = " " + text
    return [cut[1:] for cut in CUT.findall(spaced)] if WIDE_SPACE.search(spaced) else text.split(" ")


class AlignedTexts:
    """The texts of a block, each as the numbers of its cuts in ``cuts``."""

    def __init__(self, encoders: Encoders, texts: pa.ChunkedArray):
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        rows = [np.array([known[c] for c in _cut(text.as_py() or "")], np.int32) for text in texts]
        self.cuts = AlignedCuts(encoders, [" " + cut for cut in known])
        # A text with a cut that a tokenizer changes has no tokens at all.
        self.rows = [row if self.cuts.same[row].all() else row[:0] for row in rows]
        self.flat = np.concatenate([*self.rows, np.zeros(0, np.int32)])
        self.ends = np.cumsum([len(row) for row in self.rows])

    def pair_counts(self) -> np.ndarray:
        """In how many texts each pair is linked."""
        cuts, counts, start = self.cuts, np.zeros(len(self.cuts.pairs), np.int64), 0
        while start < len(self.rows):
            held = self.ends[start] + HELD
            stop = max(start + 1, int(np.searchsorted(self.ends, held, "right")))
            rows = self.rows[start:stop]
            text = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
            once = counted(text << 32 | np.concatenate(rows))[0]
            here, link = _crossed(once & 2**32 - 1, cuts.link_cut, len(cuts.same))
            linked = counted((once >> 32)[here] << 32 | cuts.link_pair[link])[0]
            counts += np.bincount(linked & 2**32 - 1, minlength=len(counts))
            start = stop
        return counts

    def sums(self, per_cut: np.ndarray) -> np.ndarray:
        """Sum over the cuts of each text."""
        return np.diff(np.concatenate([[0], np.cumsum(per_cut[self.flat])])[np.concatenate([[0], self.ends]).astype(np.int64)])

    def forms(self) -> list[str]:
        forms = self.cuts.forms()
        return [";".join([forms[i] for i in row.tolist()]) for row in self.rows]


def pair_values(asked_keys: list[np.ndarray], asked_counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All distinct pairs, ascending, with twice their count, plus one where no other pair of
    the same first id has a higher one.

    Counts are dense vectors in the order of a perfect hash of the pairs, added two by two.
    """
    keys = np.unique(np.concatenate(asked_keys))
    number = PerfectHash(keys)
    by_number = np.empty_like(keys)
    by_number[number(keys)] = keys

    def vector(low: int, high: int) -> np.ndarray:
        if high - low > 1:
            middle = (low + high) // 2
            return vector(low, middle) + vector(middle, high)
        counts, place = np.zeros(len(keys), np.int64), number(asked_keys[low])
        if not np.array_equal(by_number[place], asked_keys[low]):
            raise ValueError("a pair is missing from the hash")
        counts[place] = asked_counts[low]
        return counts

    counts = vector(0, len(asked_keys))[number(keys)]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] >> np.uint64(32) != keys[:-1] >> np.uint64(32)]))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys))))
    return keys, 2 * counts + (counts == highest)


def align_tokens(documents: DataFrame, key: Column, text: Column, byte_level_file: str, piece_file: str) -> DataFrame:
    """Links between the tokens of two tokenizers in every text, with corpus-wide counts.

    ``byte_level_file`` is a byte-level BPE vocabulary, which encodes a space and the text;
    ``piece_file`` a SentencePiece model that adds this space itself. Returns one row per
    document: ``id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best`` links
    whose pair of ids is linked in more documents than, or as many as, any other pair of its
    first id; ``count_sum``, the sum of these document counts over all links; ``alignment``, as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and those that a tokenizer doesn't reproduce
    byte by byte, have no tokens: zeros and an empty alignment. Rows that repeat count each.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = share_vocabulary(spark, byte_level_file), share_vocabulary(spark, piece_file)
    texts = blocks.in_blocks(documents, key, text, BLOCK_BYTES)

    def ask(group: pa.Table) -> pa.Table:
        aligned = AlignedTexts(_encoders(*names), group.column("text"))
        counts = aligned.pair_counts()
        pairs = aligned.cuts.pairs
        return blocks.table_of([blocks.asked(0, group.column("block")[0].as_py(), shards, pairs, counts, pairs >> np.uint64(32))])

    def answer(group: pa.Table) -> pa.Table:
        asked_keys = [np.frombuffer(k.as_py(), np.uint64) for k in group.column("keys")]
        asked_counts = [np.frombuffer(c.as_py(), np.uint32) for c in group.column("counts")]
        return blocks.answers(group, asked_keys, *pair_values(asked_keys, asked_counts))

    def look_up(group: pa.Table, answered: pa.Table) -> pa.Table:
        if not len(group):
            return look_up_schema.empty_table()
        aligned = AlignedTexts(_encoders(*names), group.column("text"))
        cuts = aligned.cuts
        keys, values = blocks.lookup(answered, 0, np.int64)
        values = values[np.searchsorted(keys, cuts.pairs)] if len(keys) else np.zeros(0, np.int64)
        figures = (cuts.n_first, cuts.n_second, cuts.n_groups, cuts.per_cut(np.ones_like(values)), cuts.per_cut(values & 1), cuts.per_cut(values >> 1))
        return pa.Table.from_arrays([group.column("id"), *[pa.array(aligned.sums(f)) for f in figures],
                                     pa.array(aligned.forms(), pa.string())], schema=look_up_schema)

    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    look_up_schema = pa.schema([("id", pa.int64()), *[(n, pa.int64()) for n in numbers], ("alignment", pa.string())])
    answered = texts.groupBy("block").applyInArrow(ask, blocks.ASKED).groupBy("shard").applyInArrow(answer, blocks.ANSWERED)
    return texts.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        look_up, f"id bigint, {', '.join(f'{n} bigint' for n in numbers)}, alignment string")
