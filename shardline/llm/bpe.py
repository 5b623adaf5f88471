"""Byte-pair encoding and decoding of whole texts with a published tokenizer.

``encode_texts`` adds the packed token ids of a text column and
``decode_ids`` turns such ids back into text. Each task cuts a text at its
spaces and looks every chunk up in a cache of the worker process. Chunks that
are new to the worker are encoded together: the symbols of all their words
lie in one flat array, and each round merges the lowest-ranked pair of every
word, found by binary search over the sorted pair keys. No step shuffles.

Defined results: a null text counts as empty and gives no ids; null ids give
the empty text; special tokens written out in a text get their own ids, as the
tokenizer's library does; other columns pass through unchanged.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Cached chunks a worker keeps before it starts afresh (about 30 MB).
CACHE_ENTRIES = 200_000
#: Texts looked up, and handed on, together; a worker holds the ids and decoded texts of no more than these.
BATCH_TEXTS = 200
#: Latin letters and the punctuation after them: split alike by every byte-level tokenizer, and already composed.
PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?#%&$*]*)")
#: Longest word, in bytes, that joins the merge rounds, of which it may need as many; the tokenizer's library takes longer ones, such as encoded files.
LONG_WORD = 1000
#: New chunks encoded together, which bounds the arrays of the merge rounds.
BATCH_WORDS = 50_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE vocabulary as sorted pair keys.

    Encodes many words at once; see ``encode``.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        left, right, merged = np.array(pairs, np.int64).T
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.merged, self.ranks = keys[order], merged[order], order
        self.never = len(keys)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each (non-empty) word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        ids = self.inner[text]
        ids[ends - 1] = self.final[text[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        while len(ids):
            spot, rank = self._ranked_pairs(ids, word)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.r_[first, len(ids)])
            active = np.repeat(lowest < self.never, sizes)
            done_ids.append(ids[~active])
            done_words.append(word[~active])
            merge = active & (rank == np.repeat(lowest, sizes))
            merge = _leftmost(merge)
            ids = np.where(merge, self.merged[spot], ids)
            keep = active & ~np.r_[False, merge[:-1]]
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return ids[order].astype("<u4"), np.bincount(word, minlength=len(words))

    def _ranked_pairs(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table and rank of the pair that starts at each symbol."""
        pair = ids << 32 | np.r_[ids[1:], 0]
        spot = np.minimum(np.searchsorted(self.keys, pair), self.never - 1)
        known = (self.keys[spot] == pair) & np.r_[word[1:] == word[:-1], False]
        return spot, np.where(known, self.ranks[spot], self.never)


def _leftmost(merge: np.ndarray) -> np.ndarray:
    """Of merges that overlap, as in a run of one letter, keep every other one from the left."""
    if not (merge[1:] & merge[:-1]).any():
        return merge
    at = np.arange(len(merge))
    start = np.maximum.accumulate(np.where(merge & ~np.r_[False, merge[:-1]], at, 0))
    return merge & ((at - start) % 2 == 0)


class TextEncoder:
    """Encodes texts with the tokenizer file at ``path``; one lives in each worker process."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        normalizer = self.library.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.table = MergeTable(spec["model"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.cache: dict[str, bytes] = {}

    def words(self, chunk: str) -> list[bytes]:
        """The normalised words of a piece of text, as the tokenizer splits them."""
        if plain := PLAIN_WORD.fullmatch(chunk):
            word, mark = plain.groups()
            word = word.lower().encode() if self.lowers else word.encode()
            return [word, mark.encode()] if mark else [word]
        if self.library.normalizer:
            chunk = self.library.normalizer.normalize_str(chunk)
        return [chunk[a:b].encode() for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(chunk) if b > a]

    def encode_chunks(self, chunks: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """(chunk, packed ids) for each chunk."""
        chunks = list(chunks)
        for at in range(0, len(chunks), BATCH_WORDS):
            part = chunks[at : at + BATCH_WORDS]
            split = [self.words(c) for c in part]
            words = [w for ws in split for w in ws]
            if not words:
                yield from ((c, b"") for c in part)
                continue
            ids, sizes = self.encode_words(words)
            per_chunk = np.fromiter(map(len, split), np.int64, len(split))
            ends = np.r_[0, np.cumsum(sizes)][np.cumsum(per_chunk)] * 4
            packed, start = ids.tobytes(), 0
            for c, end in zip(part, ends.tolist(), strict=True):
                yield c, packed[start:end]
                start = end

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each (non-empty) word has."""
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        ids, sizes = self.table.encode([w if len(w) <= LONG_WORD else w[:1] for w in words] if long else words)
        ends, parts, done, symbols = np.cumsum(sizes), [], 0, byte_symbols()
        for i in long:
            tokens = self.library.model.tokenize("".join(map(symbols.__getitem__, words[i])))
            parts += [ids[done : ends[i] - 1], np.array([t.id for t in tokens], "<u4")]
            done, sizes[i] = ends[i], len(tokens)
        return np.concatenate([*parts, ids[done:]]), sizes

    def learn(self, chunks: set[str]) -> None:
        """Put the ids of chunks the cache lacks into it."""
        new = chunks.difference(self.cache)
        if len(self.cache) + len(new) > CACHE_ENTRIES:
            self.cache, new = {}, chunks
        self.cache.update(self.encode_chunks(new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text, for tokenizers that drop white space."""
        parts = [self.special_split.split(t) if "<" in t else [t] for t in texts]
        chunks = [[p.split(" ") for p in own[::2]] for own in parts]
        self.learn({c for own in chunks for part in own for c in part})
        out = []
        for own, names in zip(chunks, parts, strict=True):
            ids = [b"".join(map(self.cache.__getitem__, part)) for part in own]
            out.append(ids[0] + b"".join(self.special[s] + i for s, i in zip(names[1::2], ids[1:], strict=True)))
        return out


@functools.cache
def token_names(path: str) -> list[str]:
    """The string of each token id."""
    vocab = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    names = [""] * (max(vocab.values()) + 1)
    for name, i in vocab.items():
        names[i] = name
    return names


def decode(packed: bytes, names: list[str]) -> str:
    """The token strings joined by spaces, which is how a tokenizer without a decoder writes ids out."""
    return " ".join(map(names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@functools.cache
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_batches(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, nulls as empty, a few at a time."""
    for at in range(0, len(column), BATCH_TEXTS):
        yield [t or "" for t in column[at : at + BATCH_TEXTS].to_pylist()]


def encoded(texts: Iterator[pa.Array], path: str) -> Iterator[pa.Array]:
    """Packed ids of the texts, a few at a time."""
    own = encoder(path)
    for batch in texts:
        for part in text_batches(batch):
            yield pa.array(own.encode(part), pa.binary())


def decoded(packed: Iterator[pa.Array], path: str) -> Iterator[pa.Array]:
    """Texts of packed ids, a few at a time."""
    names = token_names(path)
    for batch in packed:
        for at in range(0, len(batch), BATCH_TEXTS):
            yield pa.array([decode(p.as_py() or b"", names) for p in batch[at : at + BATCH_TEXTS]], pa.string())


def encode_texts(df: DataFrame, text: str | Column, path: str, into: str = "ids") -> DataFrame:
    """Add ``into``: the ids of each text as packed little-endian unsigned 32-bit integers.

    ``path`` must be readable on every worker. For tokenizers that drop white
    space and mark the ends of words.
    """

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encoded(texts, path)

    return df.withColumn(into, ids(text))


def decode_ids(df: DataFrame, ids: str | Column, path: str, into: str = "decoded") -> DataFrame:
    """Add ``into``: the text of packed ids, special tokens included."""

    @F.arrow_udf("string")
    def texts(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return decoded(packed, path)

    return df.withColumn(into, texts(ids))
