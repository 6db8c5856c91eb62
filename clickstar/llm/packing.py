"""Packing tokenised documents into training sequences with minimum bin slack.

Each task packs its own partition. Documents longer than a sequence fill whole
sequences; what remains of them, and all shorter documents, wait in a small
pool. For each sequence a subset-sum search over the waiting lengths finds the
selection that comes closest to filling it.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from clickstar.session import read_table

SEQUENCE_TOKENS = 4096
POOL_TOKENS = 32 * SEQUENCE_TOKENS
END_OF_DOCUMENT = 2
_CACHED_WORDS = 800_000
_WORDS_AT_ONCE = 20_000
_ID_BYTES = 4


def _stays_letters(word: str) -> bool:
    """True if a word is made of letters and still is when normalised and in lower case.

    Some letters become a letter and a combining mark, which a tokenizer joins to
    the punctuation that follows.
    """
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, looked up word by word.

    Fits tokenizers that drop white space and treat letters and punctuation
    apart. Punctuation at the end of a word is looked up for itself. New words
    are encoded many at a time: those of letters only in one line, where an
    end-of-word token closes each, all others parted by a special token. Plain
    letters A-Z need none of the tokenizer's rules for other scripts and signs,
    only its vocabulary.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._mark_id, mark = max(self._tokenizer.get_added_tokens_decoder().items())
        self._mark = mark.content
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = WhitespaceSplit()
        normalizer = self._tokenizer.normalizer
        self._folds = normalizer is not None and normalizer.normalize_str("A") == "a"
        self._known: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {}

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> np.ndarray:
        encoded = (tokenizer or self._tokenizer).encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded[0].ids, "<u4")

    def _store(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        for word, start, end in zip(words, (starts * _ID_BYTES).tolist(), (ends * _ID_BYTES).tolist(), strict=True):
            self._known[word] = data[start:end]

    def _learn_letters(self, letters: set[str], tokenizer: Tokenizer) -> list[str]:
        """Encode words of letters; returns those whose ends cannot be told apart."""
        words, left = list(letters.difference(self._known)), []
        for i in range(0, len(words), _WORDS_AT_ONCE):
            part = words[i : i + _WORDS_AT_ONCE]
            ids = self._ids(" ".join(part), tokenizer)
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(part):
                self._store(part, ids, np.concatenate(([0], ends[:-1])), ends)
            else:  # a letter whose lower-case form is more than a letter
                left += part
        return left

    def _learn(self, words: set[str]) -> None:
        stems = {w: stem for w in words if (stem := w.rstrip(string.punctuation)) != w}
        distinct = words.difference(stems).union(stems.values())
        distinct.discard("")
        plain = {s for s in distinct if s.isascii() and s.isalpha()}
        folded = {s: low for s in plain if (low := s.lower()) != s} if self._folds else {}
        left = self._learn_letters(plain.difference(folded).union(folded.values()), self._plain)
        self._known.update((s, self._known[low]) for s, low in folded.items() if low in self._known)
        signs = distinct.difference(plain)
        foreign = {s for s in signs if _stays_letters(s)}
        left += self._learn_letters(foreign, self._tokenizer)
        signs.difference_update(foreign)
        others = left + list(signs & words) + [w for w, stem in stems.items() if stem in signs]
        for i in range(0, len(others), _WORDS_AT_ONCE):
            part = others[i : i + _WORDS_AT_ONCE]
            ids = self._ids(self._mark.join(part))
            marks = np.flatnonzero(ids == self._mark_id)
            if len(marks) == len(part) - 1:
                self._store(part, ids, np.concatenate(([0], marks + 1)), np.concatenate((marks, [len(ids)])))
            else:  # the special token is part of a text
                self._known.update((word, self._ids(word).tobytes()) for word in part)
        self._known[""] = b""
        for word, stem in stems.items():
            if stem not in signs:
                ending = word[len(stem) :]
                if ending not in self._endings:
                    self._endings[ending] = self._ids(ending).tobytes()
                self._known[word] = self._known[stem] + self._endings[ending]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        for words in split:
            yield b"".join(map(self._known.__getitem__, words))

    def forget(self) -> None:
        """Drop the words learned so far: workers live on after a task and need their memory for others."""
        self._known, self._endings = {}, {}


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def closest_fill(lengths: Counter[int], capacity: int) -> Counter[int]:
    """The longest length plus those others that together come closest to ``capacity`` without passing it.

    Bit ``n`` of ``reached`` says that the lengths seen so far can add up to
    ``n``; walking back through its earlier states gives how many of each length
    are in the selection. All lengths must be from 1 to ``capacity``.
    """
    longest = max(lengths)
    room = capacity - longest
    limit = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(lengths, reverse=True):
        left, lot = lengths[length] - (length == longest), 1
        while left > 0 and not reached >> room & 1:
            lot = min(lot, left)
            steps.append((reached, length, lot))
            reached |= (reached << (length * lot)) & limit
            left, lot = left - lot, lot * 2
    total, taken = reached.bit_length() - 1, Counter({longest: 1})
    for before, length, lot in reversed(steps):
        if not before >> total & 1:
            taken[length] += lot
            total -= length * lot
    return taken


class _Pool:
    """Waiting pieces ``(document, start, ids)`` by length."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.tokens = capacity, 0
        self.pieces: dict[int, list[tuple]] = defaultdict(list)

    def add(self, document: tuple, start: int, ids: bytes) -> None:
        if ids:
            self.pieces[len(ids) // _ID_BYTES].append((document, start, ids))
            self.tokens += len(ids) // _ID_BYTES

    def _take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
        self.tokens -= length
        return piece

    def next_sequence(self) -> list[tuple]:
        """Pieces that fill one sequence; the last is cut where no selection fills it exactly."""
        taken = closest_fill(Counter({n: len(p) for n, p in self.pieces.items()}), self.capacity)
        sequence = [self._take(n) for n, times in taken.items() for _ in range(times)]
        slack = self.capacity - sum(n * times for n, times in taken.items())
        if slack and self.pieces:
            document, start, ids = self._take(max(self.pieces))
            sequence.append((document, start, ids[: slack * _ID_BYTES]))
            self.add(document, start + slack, ids[slack * _ID_BYTES :])
        return sequence

    def last_sequences(self) -> Iterator[list[tuple]]:
        """The rest, less than one sequence, in sequences whose lengths are powers of two."""
        rest = [piece for length in sorted(self.pieces, reverse=True) for piece in self.pieces[length]]
        while self.tokens:
            room = 1 << (self.tokens.bit_length() - 1)
            self.tokens -= room
            sequence = []
            while room:
                document, start, ids = rest.pop(0)
                cut = min(room, len(ids) // _ID_BYTES)
                sequence.append((document, start, ids[: cut * _ID_BYTES]))
                if len(ids) > cut * _ID_BYTES:
                    rest.insert(0, (document, start + cut, ids[cut * _ID_BYTES :]))
                room -= cut
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can open.
    Each document is its token ids and ``end_id``; a null text has only that.
    Columns: ``key``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed
    each for itself. All sequences are full, but for the last ones of each
    partition: these have power-of-two lengths, which need no padding either.
    """
    end = end_id.to_bytes(_ID_BYTES, "little")
    whole = capacity * _ID_BYTES
    columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pool = _encoder(tokenizer), _Pool(capacity)
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(sequence: list[tuple]) -> None:
            nonlocal sequence_id
            offset = 0
            for (name, total), start, ids in sequence:
                length = len(ids) // _ID_BYTES
                rows.append((name, start, length, ids, total, sequence_id, offset))
                offset += length
            sequence_id += 1

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = (t if isinstance(t, str) else "" for t in part["text"])
                for name, ids in zip(part["key"], encoder.encode(texts), strict=True):
                    ids += end
                    document = (name, len(ids) // _ID_BYTES)
                    full = len(ids) - len(ids) % whole
                    for i in range(0, full, whole):
                        place([(document, i // _ID_BYTES, ids[i : i + whole])])
                    pool.add(document, full // _ID_BYTES, ids[full:])
                while pool.tokens >= POOL_TOKENS:
                    place(pool.next_sequence())
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
        while pool.tokens >= capacity:
            place(pool.next_sequence())
        for sequence in pool.last_sequences():
            place(sequence)
        encoder.forget()
        yield pd.DataFrame(rows, columns=columns)

    kind = docs.schema[key].dataType.simpleString()
    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        pack,
        f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("key", key)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum in place of its token ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer())
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
