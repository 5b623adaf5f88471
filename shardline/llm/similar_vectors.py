"""Exact similarity join of vectors: every pair at or above a cosine, found block by block.

Vectors near the same pivot are stored together in blocks, each with its centre
and its radius as angles on the unit sphere. By the triangle inequality, two blocks can
only hold a close pair if their centres are no further apart than both radii
and the angle sought. Such blocks are compared as matrices. Every vector is
stored once: tasks read the blocks they compare, and none are copied for it.
Equal vectors are compared as one and counted by their number.

Where vectors are spread evenly over many dimensions, every block is near every
other and the join compares all pairs; it stays exact, in blocks of bounded size.

Defined results: vectors that are null, empty, zero or hold null or non-finite
components link with nothing; vectors of different lengths never link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardline.llm.graphs import components
from shardline.llm.tables import written

#: Vectors per pivot, and the most pivots, which every task holds.
CELL_VECTORS, MOST_PIVOTS = 8192, 2048
#: The most vectors and bytes of a block, and rows of the similarity matrix held at once.
BLOCK_VECTORS, BLOCK_BYTES, MATRIX_ROWS = 4096, 4 << 20, 256
#: More than single precision can be off by.
SINGLE_MARGIN = 1e-4

BLOCK = "ids array<long>, n array<long>, same array<binary>, vectors binary, centre array<double>, radius double, block binary"


def component_type(vectors: DataFrame) -> str:
    """How components are stored: in single precision if they come so, else in double."""
    return "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "<f8"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, same, vector) of rows (vec_id, embedding): the components as bytes, and a digest that equal vectors share.

    Both are null for vectors that cannot link.
    """
    stored = component_type(vectors)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for item in batch.column("embedding"):
                values = np.array(item.as_py() or [0], np.float64) + 0.0
                usable = np.isfinite(values).all() and values.any()
                held.append(values.astype(stored).tobytes() if usable else None)
            digests = [v and hashlib.blake2b(v, digest_size=16).digest() for v in held]
            columns = [batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(held, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "same", "vector"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(rows, "vec_id long, same binary, vector binary")


def unit_rows(vectors: list[bytes], stored: str) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), stored).reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def unit_rows_of(block: dict, stored: str) -> np.ndarray:
    """The vectors of a block as rows of length one."""
    size = len(block["vectors"]) // len(block["ids"])
    return unit_rows([block["vectors"][at : at + size] for at in range(0, len(block["vectors"]), size)], stored)


def pick_pivots(known: DataFrame, stored: str) -> dict[int, np.ndarray]:
    """Pivots per vector length in bytes: about one in CELL_VECTORS distinct vectors, picked by a hash."""
    some = known.where(F.pmod(F.xxhash64("same"), F.lit(CELL_VECTORS)) == 0).dropDuplicates(["same"])
    picked = some.select("same", "vector").orderBy("same").limit(MOST_PIVOTS).collect()
    pivots: dict[int, list[bytes]] = {}
    for row in picked:
        pivots.setdefault(len(row.vector), []).append(bytes(row.vector))
    return {length: unit_rows(own, stored) for length, own in pivots.items()}


def with_cells(classes: DataFrame, pivots: dict[int, np.ndarray], stored: str) -> DataFrame:
    """Add ``size``, the bytes of each vector, and ``cell``, its nearest pivot of that size."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            size = np.fromiter(map(len, vectors), np.int64, len(vectors))
            cell = np.zeros(len(vectors), np.int64)
            for length in np.unique(size).tolist():
                own = np.flatnonzero(size == length)
                for at in range(0, len(own) if length in pivots else 0, 1000):
                    part = own[at : at + 1000]
                    cell[part] = (unit_rows([vectors[i] for i in part], stored) @ pivots[length].T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(size), pa.array(cell)], [*batch.schema.names, "size", "cell"])

    return classes.mapInArrow(rows, "same binary, first long, n long, vector binary, size long, cell long")


def blocks(dealt: DataFrame, stored: str) -> DataFrame:
    """The vectors of each cell in blocks of bounded size, see BLOCK."""

    def block(rows: list[dict]) -> dict:
        unit = unit_rows([r["vector"] for r in rows], stored)
        centre = unit.sum(0)
        centre = centre / np.linalg.norm(centre) if np.linalg.norm(centre) > 1e-9 else unit[0]
        return {
            "ids": [r["first"] for r in rows], "n": [r["n"] for r in rows], "same": [r["same"] for r in rows],
            "vectors": b"".join(r["vector"] for r in rows), "centre": centre.tolist(),
            "radius": float(np.arccos(np.clip(unit @ centre, -1, 1)).max()), "block": rows[0]["same"],
        }

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("n", pa.list_(pa.int64())), ("same", pa.list_(pa.binary())),
                            ("vectors", pa.binary()), ("centre", pa.list_(pa.float64())), ("radius", pa.float64()), ("block", pa.binary())])
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and ((row["size"], row["cell"]) != (held[0]["size"], held[0]["cell"]) or len(held) >= min(BLOCK_VECTORS, BLOCK_BYTES // row["size"])):
                    yield pa.RecordBatch.from_pylist([block(held)], schema)
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist([block(held)], schema)

    place = ["size", "cell", "first"]
    return dealt.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(packed, BLOCK)


def may_link(least: float) -> Column:
    """Whether blocks ``a`` and ``b`` may hold a close pair, true for one order of the two only.

    Centres of different lengths have no angle, so their blocks never meet.
    """
    lower = F.col("a.block") < F.col("b.block")
    even = F.xxhash64("a.block").bitwiseXOR(F.xxhash64("b.block")).bitwiseAND(F.lit(1)) == 0
    cosine = F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = cosine.isNotNull() & (angle <= F.col("a.radius") + F.col("b.radius") + float(np.arccos(least)) + 1e-6)
    return (F.col("a.block") == F.col("b.block")) | ((lower == even) & near)


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of rows of ``a`` and ``b`` with a dot product of at least ``least``: sought in single precision, decided in double.

    With ``a`` and ``b`` the same array, only those with i < j.
    """
    left, right = a.astype(np.float32), b.astype(np.float32).T
    for at in range(0, len(a), MATRIX_ROWS):
        skip = at if a is b else 0
        dots = left[at : at + MATRIX_ROWS] @ right[:, skip:]
        i, j = np.divmod(np.flatnonzero(dots >= np.float32(least - SINGLE_MARGIN)), dots.shape[1])
        i, j = i + at, j + skip
        if a is b:
            i, j = i[i < j], j[i < j]
        exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) for k in range(0, len(i), 50_000)] or [np.zeros(0)])
        yield i[exact >= least], j[exact >= least]


def compare(a: dict, b: dict, stored: str, least: float) -> pa.RecordBatch:
    """Rows (node, n, other) for two blocks or one with itself: linked vectors counted per node, and links that join the same nodes as all."""
    alone = a["block"] == b["block"]
    left = unit_rows_of(a, stored)
    right = left if alone else unit_rows_of(b, stored)
    shift = 0 if alone else len(left)
    ids, n = (np.array(a[c] if alone else a[c] + b[c], np.int64) for c in ("ids", "n"))
    nodes, counts, others = [], [], []
    total, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for i, j in close_pairs(left, right, least):
        j = j + shift
        np.add.at(total, i, n[j])
        np.add.at(total, j, n[i])
        while len(apart := np.flatnonzero(group[i] != group[j])):
            x = i[apart[0]]
            new, at = np.unique(group[j[apart[i[apart] == x]]], return_index=True)
            others += ids[j[apart[i[apart] == x]][at]].tolist()
            nodes += [ids[x]] * len(new)
            counts += [0] * len(new)
            group[np.isin(group, new)] = group[x]
    linked = np.flatnonzero(total)
    nodes += ids[linked].tolist()
    counts += total[linked].tolist()
    others += [None] * len(linked)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), pa.array(others, pa.int64())], ["node", "n", "other"])


def compared(stored_blocks: DataFrame, stored: str, least: float) -> DataFrame:
    """What ``compare`` finds in all blocks that may hold close pairs."""
    columns = ["ids", "n", "vectors", "block"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                pair = batch.slice(at, 1).to_pylist()[0]
                yield compare(pair["a"], pair["b"], stored, least)

    pairs = stored_blocks.alias("a").join(stored_blocks.alias("b"), may_link(least))
    sides = [F.struct(*(F.col(f"{side}.{c}") for c in columns)).alias(side) for side in "ab"]
    return pairs.select(*sides).mapInArrow(rows, "node long, n long, other long")


def linked_vectors(vectors: DataFrame, least: float) -> DataFrame:
    """(vec_id, n_links, component_id) for rows (vec_id, embedding), linking at a cosine of ``least`` or more."""
    stored = component_type(vectors)
    usable = usable_vectors(vectors)
    known = usable.filter("vector is not null")
    pivots = pick_pivots(known, stored)
    classes = known.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("n"), F.min("vector").alias("vector"))
    placed = written(blocks(with_cells(classes, pivots, stored), stored))
    found = written(compared(placed, stored, least))
    groups = components(found.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("n").alias("links"))
    whole = placed.select(F.inline(F.arrays_zip(F.col("ids").alias("first"), "n", "same")))
    whole = whole.join(links.withColumnRenamed("node", "first"), "first", "left")
    whole = written(whole.join(groups.withColumnRenamed("node", "first"), "first", "left"))
    return usable.select("vec_id", "same").join(whole, "same", "left").select(
        "vec_id",
        F.coalesce(F.col("n") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    )
