"""Passages that repeat across documents, found in a compacted De Bruijn graph of the words.

Runs of words (k-mers) are the edges of the graph. Every window of WINDOW_WORDS
words holds one edge with the smallest hash, its anchor; the text alone decides
which one, so equal windows have equal anchors wherever they stand. Neighbouring
windows with one anchor form a path, stored as one row with its source
coordinates (document, first window, number of windows) and the path after it.

Joins then compact the graph:

- An anchor of a single document leads nowhere and drops out.
- Equal paths become one node, owned by the first document that has it. The
  node's degree tells where repeats part: while a node has one successor, and that
  one no other predecessor, the two belong to one long passage.
- The words of each long passage are read back at its owner's coordinates. Later
  documents lose the passage only if their own words have the same SHA-256.
- Where an anchor has several different paths, the owners' windows are read back
  from the texts and compared one by one, by two independent 64-bit hashes.

Defined results: a null text has no words; rows with a null id keep all words
and cover none of others; documents shorter than a window neither lose words nor
cover any. Rows that share an id are judged each by its own text, and none of them covers another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.tables import possibly_in, written
from shardline.llm.words import Powers, Words, mix, run_hashes, sliced

#: Length of a repeated passage, and of the edges that anchor it.
WINDOW_WORDS, EDGE_WORDS = 50, 16

PATHS = "array<struct<first: int, windows: int, anchor: long, path: long, after: long>>"
#: A text among those that share an id, and a path: anchor and content are hashed independently.
ROW, PATH = ["doc_id", "mark"], ["anchor", "path"]


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows within one text, the place of each one's anchor, and the hash of every edge."""
    edges, _ = words.windows(EDGE_WORDS)
    if len(edges) < WINDOW_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), edges
    _, whole = words.windows(WINDOW_WORDS)
    bits = np.uint64(max(len(edges), 1).bit_length())
    least = (mix(edges) >> bits << bits) | np.arange(len(edges), dtype=np.uint64)
    reach, width = 1, WINDOW_WORDS - EDGE_WORDS + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least, np.r_[least[step:], least[len(least) - step :]][: len(least)])
        reach += step
    at = np.flatnonzero(whole)
    return at, (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), edges


def paths(words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many paths each text has, and the PATHS fields of all of them; after the last path of a text comes 0."""
    at, anchor, edges = window_anchors(words)
    if not len(at):
        return np.zeros(len(words.first) - 1, np.int64), [np.zeros(0, np.int64)] * 5
    start = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    count = np.diff(np.r_[start, len(at)])
    first, anchor = at[start], anchor[start]
    hashes = words.placed_hashes()
    up, down = Powers.upto(len(hashes) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * up[: len(hashes)])]
    content = mix((sums[first + count + WINDOW_WORDS - 1] - sums[first]) * down[first] + count.astype(np.uint64))
    owner = words.owner()[first]
    after = np.r_[np.where(owner[1:] == owner[:-1], content[1:], np.uint64(0)), np.uint64(0)]
    fields = [first - words.first[owner], count, edges[anchor].view(np.int64), content.view(np.int64), after.view(np.int64)]
    return np.bincount(owner, minlength=len(words.first) - 1), fields


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, mark, n_words, all_sha256, paths) for rows (doc_id, mark, text)."""
    types = {"first": pa.int32(), "windows": pa.int32(), "anchor": pa.int64(), "path": pa.int64(), "after": pa.int64()}
    fields = [pa.field(*named) for named in types.items()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches):
            count, values = paths(words)
            entries = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, fields, strict=True)], fields=fields)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)].astype(np.int32)), entries)
            digests = [hashlib.sha256(t).hexdigest() for t in words.joined(np.ones(len(words.starts), bool))]
            columns = [part.column("doc_id"), part.column("mark"), pa.array(np.diff(words.first)), pa.array(digests), lists]
            yield pa.RecordBatch.from_arrays(columns, [*ROW, "n_words", "all_sha256", "paths"])

    return docs.mapInArrow(rows, f"doc_id long, mark long, n_words long, all_sha256 string, paths {PATHS}")


def compacted(nodes: DataFrame) -> DataFrame:
    """(anchor, path, doc_id, mark, first, windows): the long passages that nodes (own, times, after) without branches form.

    Each is named by its first path and stands at its owner's coordinates. All
    texts with a node that has one successor, met as often as the node itself,
    hold both in a row; so do the owner's coordinates, which put the nodes in order.
    """
    along = Window.partitionBy(*ROW).orderBy("first")
    before = lambda column: F.lag(column).over(along)
    follows = (before("after") == F.col("path")) & (before("times") == F.col("times")) & (before(F.col("first") + F.col("windows")) == F.col("first"))
    placed = nodes.select(*PATH, "own.doc_id", "own.mark", "own.first", "own.windows", "times", "after")
    placed = placed.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("passage", F.sum("starts").over(along))
    passages = placed.groupBy(*ROW, "passage").agg(F.min(F.struct("first", *PATH)).alias("head"), F.sum("windows").cast("int").alias("windows"))
    return passages.select("head.anchor", "head.path", *ROW, "head.first", "windows")


def read_back(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The rows (doc_id, mark, text) that the spans (doc_id, mark, ...) lie in, each with the list of its ``spans``."""
    fields = [c for c in spans.columns if c not in ROW]
    lists = written(spans.groupBy(*ROW).agg(F.collect_list(F.struct(*fields)).alias("spans")))
    return possibly_in(docs, "doc_id", lists.select("doc_id")).join(lists, ROW)


def span_digests(words: Words, starts: np.ndarray, windows: np.ndarray) -> list[bytes]:
    """SHA-256 of the words in so many windows from each start on, joined by single spaces."""
    texts = words.joined(np.ones(len(words.starts), bool))
    place = np.r_[0, np.cumsum(words.ends - words.starts + 1)]
    owner = np.searchsorted(words.first, starts, "right") - 1
    base = place[words.first[owner]]
    low, high = place[starts] - base, place[starts + windows + WINDOW_WORDS - 1] - 1 - base
    return [hashlib.sha256(memoryview(texts[i])[a:b]).digest() for i, a, b in zip(owner.tolist(), low.tolist(), high.tolist(), strict=True)]


def flat_spans(part: pa.RecordBatch, words: Words, names: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For all ``spans`` of a batch: the row and the first word of each, and its named fields."""
    spans = part.column("spans")
    flat, row = spans.flatten(), np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    return row, flat.field("first").to_numpy() + words.first[row], [flat.field(n).to_numpy() for n in names]


def owner_digests(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """(anchor, path, owner, windows, digest): the words of each passage, read at its owner's coordinates."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches):
            row, start, (windows, anchor, path) = flat_spans(part, words, ["windows", *PATH])
            digests = pa.array(span_digests(words, start, windows), pa.binary())
            columns = [pa.array(anchor), pa.array(path), part.column("doc_id").take(pa.array(row)), pa.array(windows), digests]
            yield pa.RecordBatch.from_arrays(columns, [*PATH, "owner", "windows", "digest"])

    found = read_back(docs, passages).mapInArrow(rows, "anchor long, path long, owner long, windows int, digest binary")
    return found.dropDuplicates(PATH)


def owner_windows(docs: DataFrame, owned: DataFrame) -> DataFrame:
    """(anchor, path, doc_id, step, window): every window of the owned paths (doc_id, mark, first, windows, anchor, path), by hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches):
            hashes = run_hashes(words.placed_hashes(), WINDOW_WORDS)
            row, start, (count, anchor, path) = flat_spans(part, words, ["windows", *PATH])
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            doc = np.repeat(part.column("doc_id").to_numpy()[row], count)
            columns = [np.repeat(anchor, count), np.repeat(path, count), doc, step.astype(np.int32), hashes[np.repeat(start, count) + step].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*PATH, "doc_id", "step", "window"])

    return read_back(docs, owned).mapInArrow(rows, "anchor long, path long, doc_id long, step int, window long")


def repeated_windows(docs: DataFrame, described: DataFrame) -> DataFrame:
    """(doc_id, mark, first, windows, digest, steps): the windows that also start in a document with a smaller id.

    Either all windows of a span count, if its words have the digest, or those at its steps.
    """
    edges = described.filter("doc_id is not null").select(*ROW, F.explode("paths").alias("p")).select(*ROW, "p.*")
    shared = edges.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("path") < F.max("path")).alias("branches")
    )
    shared = written(shared.filter("low < high").select("anchor", "branches"))
    edges = written(possibly_in(edges, "anchor", shared.select("anchor")).join(shared, "anchor"))
    nodes = written(
        edges.groupBy(*PATH).agg(
            F.min(F.struct(*ROW, "first", "windows", "branches")).alias("own"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("times"),
            F.when(F.min("after") == F.max("after"), F.min("after")).alias("after"),
        )
    )
    passages = written(owner_digests(docs, compacted(nodes.filter("own.doc_id < last"))))
    whole = edges.drop("windows").join(passages, PATH).filter("owner < doc_id")

    branching = nodes.filter("own.branches").select(*PATH, "own.doc_id", "own.mark", "own.first", "own.windows")
    windows = written(owner_windows(docs, branching))
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    met = windows.join(earliest, ["anchor", "window"]).filter("low < doc_id")
    partly = written(met.groupBy(*PATH, "doc_id").agg(F.collect_set("step").alias("steps")))
    owned = edges.join(partly, [*PATH, "doc_id"])
    return whole.select(*ROW, "first", "windows", "digest", F.lit(None).cast("array<int>").alias("steps")).unionByName(
        owned.select(*ROW, "first", "windows", F.lit(None).cast("binary").alias("digest"), "steps")
    )


def covered_words(words: Words, part: pa.RecordBatch) -> np.ndarray:
    """Whether each word lies in one of the windows of the batch's ``spans``."""
    _, start, (windows,) = flat_spans(part, words, ["windows"])
    flat = part.column("spans").flatten()
    digests, steps = flat.field("digest"), flat.field("steps")
    whole = np.flatnonzero(digests.is_valid().to_numpy(zero_copy_only=False))
    own = span_digests(words, start[whole], windows[whole])
    whole = whole[[a == b for a, b in zip(own, digests.take(pa.array(whole)).to_pylist(), strict=True)]] if len(whole) else whole
    each = pc.fill_null(pc.list_value_length(steps), 0).to_numpy()
    single = np.repeat(start, each) + steps.flatten().to_numpy()
    begin, end = np.r_[start[whole], single], np.r_[start[whole] + windows[whole], single + 1] + WINDOW_WORDS - 1
    size = len(words.starts) + 1
    return np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, kept_sha256) for rows (doc_id, text), without words that an earlier document has.

    ``kept`` is the remaining text, its words joined by single spaces, for the
    documents that lose any; it is null where the whole text stays.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    described = written(describe(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches):
            covered = covered_words(words, part)
            texts = words.joined(~covered)
            digests = [hashlib.sha256(t).hexdigest() for t in texts]
            removed, kept = pa.array(words.per_text(covered)), pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*map(part.column, ROW), removed, kept, pa.array(digests)], [*ROW, "removed", "kept", "kept_sha256"])

    cut = read_back(docs, repeated_windows(docs, described)).mapInArrow(rows, "doc_id long, mark long, removed long, kept string, kept_sha256 string")
    return described.drop("paths").join(cut.dropDuplicates(ROW), ROW, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        "kept",
        F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256"),
    )
