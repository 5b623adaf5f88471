"""Token counts of whole texts by a two-tier lookup, without any shuffle.

A text is cut at its spaces. The token count of each chunk comes from a
compact table of frequent pre-tokens, broadcast to every worker, or else from
the worker's own cache; only chunks that neither holds are encoded. The
table lists the tokenizer's own vocabulary, which its makers drew from the most
frequent strings of a large corpus, so its size is bounded by the vocabulary
and it costs no pass over the texts.

Defined results: a null text counts as empty, with 0 tokens; a special token
written out in a text counts as one; other columns pass through unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.bpe import CACHE_ENTRIES, TextEncoder, byte_symbols, encoder, text_batches, token_names

#: A space inside a longer run of white space: the run must then be split as a whole.
LONG_GAP = re.compile(r"\s \s")


def frequent_lengths(path: str) -> dict[str, int]:
    """Token count of every vocabulary entry that is a chunk of text after a space."""
    own, byte = encoder(path), {s: i for i, s in enumerate(byte_symbols())}
    entries = []
    for name in token_names(path):
        if name.startswith(byte_symbols()[ord(" ")]):
            try:
                entries.append(bytes(byte[s] for s in name[1:]).decode())
            except UnicodeDecodeError:
                continue
    return dict(zip(entries, _lengths(own, [f" {e}" for e in entries]), strict=True))


def _lengths(own: TextEncoder, chunks: list[str]) -> list[int]:
    return [len(ids) // 4 for _, ids in own.encode_chunks(chunks)]


class TokenCounter:
    """Counts the tokens of texts; one lives in each worker process."""

    def __init__(self, path: str, frequent: dict[str, int]):
        self.own, self.frequent = encoder(path), frequent
        self.cache: dict[str, int] = dict(frequent)

    def learn(self, chunks: set[str]) -> None:
        new = chunks.difference(self.cache)
        if len(self.cache) + len(new) > CACHE_ENTRIES:
            self.cache = dict(self.frequent)
            new = chunks.difference(self.cache)
        ordered = list(new)
        self.cache.update(zip(ordered, _lengths(self.own, [f" {c}" for c in ordered]), strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of some texts; what is new in them is encoded together."""
        counts, heads, waiting = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = self.own.special_split.split(text) if "<|" in text else [text]
            counts[i] = len(parts) // 2
            for part in parts[::2]:
                if not part:
                    continue
                if LONG_GAP.search(part):
                    heads.append((i, part))
                    continue
                first, *rest = part.split(" ")
                heads.append((i, first))
                if rest:
                    waiting.append((i, rest))
        for (i, _), n in zip(heads, _lengths(self.own, [h for _, h in heads]), strict=True):
            counts[i] += n
        self.learn({c for _, rest in waiting for c in rest})
        for i, rest in waiting:
            counts[i] += sum(map(self.cache.__getitem__, rest))
        return counts


#: The counters of this worker process, by tokenizer file; they outlive a task.
_COUNTERS: dict[str, TokenCounter] = {}


def counter(path: str, frequent: Broadcast) -> TokenCounter:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path, frequent.value)
    return _COUNTERS[path]


def count_tokens(df: DataFrame, text: str | Column, path: str, into: str = "n_tokens") -> DataFrame:
    """Add ``into``: how many tokens each text has under the byte-level tokenizer at ``path``."""
    frequent = df.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    @F.arrow_udf("bigint")
    def counts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(path, frequent)
        for batch in texts:
            yield pa.array([n for part in text_batches(batch) for n in own.count(part)], pa.int64())

    return df.withColumn(into, counts(text))
