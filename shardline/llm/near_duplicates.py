"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full word shingles.

``describe`` gives each document its set of shingles as a fingerprint, and the
bands of a sketch: the shingle hashes fall into buckets, and each bucket keeps
its smallest one as a count of leading zeros and some bits after them, in 16
bits. ``linked_groups`` links documents at or above a similarity:

1. documents with equal sets form one class, and one of each class goes on;
2. classes that share a band gather in candidate groups;
3. within a group, sketches give an estimate, corrected for registers that
   agree by chance, and pairs that may be similar are confirmed on full sets.
   Pairs that other links already join are left out, so a group of copies costs
   a few comparisons for each member and not one for every pair.

Defined results: documents without words, or with a null text, have an empty set
and link with nothing; fewer words than a shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.llm.graphs import comparison_tasks, components
from shardline.llm.tables import possibly_in, written
from shardline.llm.words import Words, mix, sliced

SHINGLE_WORDS = 5
#: Fewest buckets of a sketch, a power of two, and registers in a band.
LEAST_BUCKETS, BAND_REGISTERS = 256, 8
#: Largest share of pairs at the similarity asked for that the bands may miss.
MOST_MISSED = 1 / 20_000
#: Bits kept after the leading zeros.
MANTISSA_BITS = 10
#: Shingles compared in one task.
TASK_SHINGLES = 2_000_000


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    runs, _ = words.windows(SHINGLE_WORDS)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
        elif b > a:
            steps = np.arange(1, b - a + 1, dtype=np.uint64)
            sets.append(mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + steps), keepdims=True) + steps[-1:]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sketch_buckets(least: float) -> int:
    """Buckets of a sketch whose bands miss no more than MOST_MISSED of the pairs with a similarity of ``least``."""
    buckets = LEAST_BUCKETS
    while (1 - least**BAND_REGISTERS) ** (buckets // BAND_REGISTERS) > MOST_MISSED:
        buckets *= 2
    return buckets


def least_sketched(least: float) -> int:
    """Size from which a set can have a similarity of ``least`` with another: that with the same set and one shingle more."""
    percent = round(100 * least)
    return -(-percent // max(100 - percent, 1))


def registers(sets: list[np.ndarray], buckets: int) -> np.ndarray:
    """A row of registers, one for each bucket, for each non-empty set; empty buckets borrow from others in a fixed order."""
    shift = np.uint64(64 - buckets.bit_length() + 1)
    flat = np.concatenate(sets)
    bucket = np.repeat(np.arange(len(sets)) * buckets, [len(s) for s in sets]) + (flat >> shift).astype(np.int64)
    first = np.r_[True, bucket[1:] != bucket[:-1]]
    rest = (flat[first] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.float64) + 0.5
    fraction, exponent = np.frexp(rest)
    zeros = int(shift) - exponent
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    out = np.full(len(sets) * buckets, -1, np.int64)
    out[bucket[first]] = np.minimum(zeros, 62) << MANTISSA_BITS | mantissa
    missing, filled, attempt = np.flatnonzero(out < 0), out >= 0, 0
    while len(missing):
        attempt += 1
        step = mix((missing % buckets + attempt * buckets).astype(np.uint64)) % np.uint64(buckets)
        source = missing - missing % buckets + step.astype(np.int64)
        found = filled[source]
        out[missing[found]] = out[source[found]]
        missing = missing[~found]
    return out.reshape(len(sets), buckets).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A key for each band of each sketch; equal bands at the same place have equal keys."""
    lanes = np.ascontiguousarray(sketches).view(np.uint64).reshape(len(sketches), -1, BAND_REGISTERS // 4)
    keys = np.broadcast_to(np.arange(lanes.shape[1], dtype=np.uint64), lanes.shape[:2])
    for lane in range(lanes.shape[2]):
        keys = mix(keys + mix(lanes[:, :, lane]) * np.uint64(3))
    return keys.view(np.int64)


def describe(docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of rows (doc_id, text); equal sets have equal set_a and set_b."""
    buckets, smallest = sketch_buckets(least), least_sketched(least)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches, lower=True):
            sets = shingle_sets(words)
            sizes = np.array([len(s) for s in sets], np.int64)
            sums = [np.array([int(np.sum(mix(s ^ np.uint64(salt)))) for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
            large = np.flatnonzero(sizes >= smallest)
            bands = np.zeros(0, np.int64)
            if len(large):
                bands = band_keys(registers([sets[i] for i in large], buckets)).ravel()
            ends = np.r_[0, np.cumsum(np.where(sizes >= smallest, buckets // BAND_REGISTERS, 0))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands))
            columns = [part.column("doc_id"), *map(pa.array, (sizes, *sums)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def chance_agreement(size_a: np.ndarray, size_b: np.ndarray, buckets: int) -> np.ndarray:
    """Share of registers that two sets with nothing in common have equal, from their sizes."""
    level = 2.0 ** -np.arange(40)[:, None]
    inside = lambda size: np.exp(-size / buckets * level / 2) - np.exp(-size / buckets * level)
    return (inside(size_a) * inside(size_b)).sum(0) / (1 << MANTISSA_BITS)


def similar_pairs(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray | None, least: float) -> Iterator[tuple[int, int]]:
    """Links that join the same documents as all pairs with a similarity of ``least`` or more would.

    With ``side``, only pairs across the two sides are compared. Documents most
    like all others come first: they join most of a group of copies at once.
    """
    buckets = sketch_buckets(least)
    sketches, sizes = registers(sets, buckets), np.array([len(s) for s in sets])
    common = np.zeros(len(ids))
    for column in sketches.T:
        _, value, times = np.unique(column, return_inverse=True, return_counts=True)
        common += times[value]
    group, todo = np.arange(len(ids)), np.ones(len(ids), bool)
    for i in np.argsort(-common, kind="stable"):
        todo[i] = False
        near = todo & (group != group[i]) & (np.minimum(sizes, sizes[i]) >= least * np.maximum(sizes, sizes[i]))
        if side is not None:
            near &= side != side[i]
        near = np.flatnonzero(near)
        if not len(near):
            continue
        chance = chance_agreement(sizes[near], sizes[i], buckets)
        estimate = ((sketches[near] == sketches[i]).mean(1) - chance) / (1 - chance)
        margin = 6 * np.sqrt(least * (1 - least) / np.minimum(buckets, np.minimum(sizes[near], sizes[i])))
        order = np.argsort(-estimate, kind="stable")
        for j in near[order[(estimate >= least - margin)[order]]]:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= round(100 * least) * (sizes[i] + sizes[j] - shared):
                group[group == group[j]] = group[i]
                yield int(ids[i]), int(ids[j])


def confirmed_links(docs: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between documents of one candidate group that are similar on their full sets."""
    picked = possibly_in(docs.select("doc_id", "text"), "doc_id", groups.select("node"))
    members = picked.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches, lower=True):
            own = shingle_sets(words)
            columns = [part.column("doc_id"), part.column("component"), pa.array([len(s) for s in own], pa.int64()), pa.array([s.tobytes() for s in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "component", "size", "shingles"])

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("component")
        component = table["component"].to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(component)) + 1, len(component)]
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = table.slice(a, b - a)
            own = [np.frombuffer(s.as_buffer(), np.uint64) for s in part["shingles"]]
            side = part["side"].to_numpy() if part["paired"][0].as_py() else None
            found += similar_pairs(part["doc_id"].to_numpy(), own, side, least)
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    described = written(members.mapInArrow(sets, "doc_id long, component long, size long, shingles binary"))
    tasks = comparison_tasks(described, "component", "doc_id", "size", TASK_SHINGLES)
    return tasks.groupBy("task").applyInArrow(links, "a long, b long")


def linked_groups(docs: DataFrame, least: float) -> DataFrame:
    """(doc_id, n_shingles, component_id) for rows (doc_id, text): the smallest id that links of similarity ``least`` reach."""
    described = written(describe(docs, least))
    key = ["set_a", "set_b"]
    known = described.filter("n_shingles > 0")
    classes = written(known.groupBy(*key).agg(F.min("doc_id").alias("first"), F.min("bands").alias("bands")))
    banded = classes.select("first", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    candidates = banded.join(hubs, "band").select(F.col("first").alias("a"), F.col("hub").alias("b"))
    groups = written(components(candidates))
    joined = components(confirmed_links(docs, groups, least))
    found = classes.drop("bands").join(joined.withColumnRenamed("node", "first"), "first", "left")
    found = written(found.select(*key, F.coalesce("component", "first").alias("component")))
    return described.join(found, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )
