"""Packing token sequences of many lengths into as few training sequences as possible.

Only the histogram of lengths decides how to pack, and it has no more entries than
a training sequence has tokens, so the plan is made in one place for any number of
documents:

1. ``few_patterns`` lists the ways to fill a sequence exactly with few
   documents.
2. ``repeat_counts`` fits how often to use each pattern, by non-negative least squares
   against the histogram, and rounds down.
3. ``residual_patterns`` packs what is left, longest first, always adding
   the longest piece that fits.

Pieces of one length are exchangeable. They are numbered, in parallel, and the
plan says in which sequence and at which offset piece k of a length lies.

Defined results: a null text is an empty document, which still takes its end token;
repeated rows are packed each; an empty table gives no pieces; columns named as the new ones are replaced.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardline.llm.bpe import byte_symbols
from shardline.llm.tables import written

#: How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents in a pattern that is fitted.
FEW = 4
#: Steps of the fit; it hardly changes after these.
FIT_STEPS = 2000


class ByteEncoder:
    """Token ids of whole texts for a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {s: i for i, s in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, name)): i for name, i in spec["model"]["vocab"].items() if name not in added}
        self.fast = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.path = path

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its patterns give up on very long runs of white space
            return np.array(library(self.path).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@functools.cache
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, text: str, path: str, size: int, end: int) -> DataFrame:
    """Replace ``text`` by its tokens and an ``end`` token, in pieces of at most ``size``.

    Adds ``piece`` (from 0), ``start`` (tokens before it), ``length``, and ``ids`` as
    packed little-endian unsigned 32-bit integers. Only the first piece may be shorter than ``size``.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, last = byte_encoder(path), np.array([end], "<u4").tobytes()
        for texts in batches:
            yield pa.array((own.encode(t.as_py() or "").astype("<u4").tobytes() + last for t in texts), pa.binary())

    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    whole = docs.select(*keep, encoded(text).alias("_ids")).withColumn("_n", F.expr("octet_length(_ids) div 4"))
    cut = whole.withColumn("piece", F.explode(F.expr(f"sequence(0, cast((_n - 1) div {size} as int))")))
    first = F.expr(f"(_n - 1) % {size} + 1")
    start = F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(first + (F.col("piece") - 1) * F.lit(size).cast("long"))
    cut = cut.withColumn("start", start).withColumn("length", F.when(F.col("piece") == 0, first).otherwise(F.lit(size)).cast("long"))
    return cut.withColumn("ids", F.expr("substring(_ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")).drop("_ids", "_n")


def few_patterns(size: int) -> np.ndarray:
    """The lengths in each pattern, filled up with zeros: some pieces of one length and one that fills the rest."""
    some = [(a,) * k + (size - k * a,) + (0,) * (FEW - 1 - k) for k in range(FEW) for a in range(1, size // max(k, 1) + 1) if size > k * a]
    return np.unique(np.sort(np.array(some, np.int64), axis=1), axis=0)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern, using no more pieces of any length than there are.

    Non-negative least squares by multiplicative steps, which keep every count
    at zero or more and never fit worse than before.
    """
    size = len(histogram) - 1
    uses = lambda x: np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size + 1) * (np.arange(size + 1) > 0)
    seen = lambda h: np.where(patterns > 0, h[patterns], 0).sum(1)
    # A pattern that needs a length with no pieces cannot be used at all.
    x = np.where(((histogram[patterns] > 0) | (patterns == 0)).all(1), 1.0, 0.0)
    target = seen(histogram.astype(float))
    for _ in range(FIT_STEPS):
        x *= target / np.maximum(seen(uses(x)), 1e-12)
    over = np.minimum(1, histogram / np.maximum(uses(x), 1e-12))
    return np.floor(x * np.where(patterns > 0, over[patterns], 1).min(1) + 1e-9).astype(np.int64)


def residual_patterns(histogram: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """(lengths, times) that use up the histogram, each sequence filled with the longest pieces that fit.

    A pattern is repeated as long as its pieces last, so the steps depend on
    the number of lengths and hardly on the number of pieces.
    """
    size, left = len(histogram) - 1, histogram.copy()
    while len(lengths := np.flatnonzero(left)):
        space, counts, at = size, {}, len(lengths) - 1
        while at >= 0 and space:
            at = min(at, int(np.searchsorted(lengths, space, "right")) - 1)
            if at < 0:
                break
            length = int(lengths[at])
            counts[length] = min(space // length, int(left[length]))
            space -= counts[length] * length
            at -= 1
        times = min(int(left[length]) // n for length, n in counts.items())
        for length, n in counts.items():
            left[length] -= n * times
        yield [length for length, n in counts.items() for _ in range(n)], times


def packing_plan(histogram: np.ndarray) -> np.ndarray:
    """Rows (length, first, sequence, offset): from piece ``first`` of a length on, pieces lie in sequences from ``sequence`` on.

    Sorted by length and first piece.
    """
    histogram = histogram.astype(np.int64)
    patterns = few_patterns(len(histogram) - 1)
    times = repeat_counts(patterns, histogram)
    used = np.bincount(patterns.ravel(), np.repeat(times, patterns.shape[1]), len(histogram)).astype(np.int64)
    used[0] = 0
    fitted = ((p[p > 0].tolist(), int(t)) for p, t in zip(patterns[times > 0], times[times > 0], strict=True))
    taken, sequence, plan = np.zeros_like(histogram), 0, []
    for lengths, n in (*fitted, *residual_patterns(histogram - used)):
        offset = 0
        for length in lengths:
            plan.append((length, taken[length], sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def packed(pieces: DataFrame, length: str, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of each piece in sequences of at most ``size`` tokens.

    Lengths lie between 1 and ``size``. Each task numbers its own pieces of every
    length; the totals of the tasks before it make the numbers unique.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(length).to_numpy().astype(np.int64)
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            place = np.empty_like(lengths)
            place[order] = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
            number = seen[lengths] + place
            seen += np.bincount(lengths, minlength=size + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(number)], [*names, "_part", "_number"])

    schema = ", ".join([f"`{name}` {kind}" for name, kind in pieces.dtypes] + ["_part long", "_number long"])
    rows = written(pieces.mapInArrow(numbered, schema))
    counts = written(rows.groupBy(F.col(length).alias("_length"), "_part").agg(F.count("*").alias("_n")))
    histogram = np.zeros(size + 1, np.int64)
    for at, n in counts.groupBy("_length").agg(F.sum("_n")).collect():
        histogram[at] = n
    plan = packing_plan(histogram)
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = written(counts.select("_length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    shared = rows.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        own, number = shared.value, numbers.to_numpy()
        row = np.searchsorted(own[:, 0] << 44 | own[:, 1], lengths.to_numpy().astype(np.int64) << 44 | number, "right") - 1
        return pa.StructArray.from_arrays([pa.array(own[row, 2] + number - own[row, 1]), pa.array(own[row, 3])], ["sequence_id", "offset"])

    met = rows.join(earlier, (rows["_part"] == earlier["_part"]) & (rows[length] == earlier["_length"]))
    found = met.select(*(rows[f"`{c}`"] for c in names), placed(rows[length], F.col("_number") + F.col("_before")).alias("_place"))
    return found.select(*(F.col(f"`{c}`") for c in names), "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every training sequence, its pieces one after the other."""
    pieces = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_pieces"))
    joined = F.aggregate("_pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.select("sequence_id", joined.alias("ids"))
