"""Quality rules: documents whose statistics lie far from those of their language and source.

``text_statistics`` describes each document by counts. ``robust_fit`` estimates
the centre and covariance of the transformed statistics for every language and
source from the documents closest to the centre (the minimum covariance
determinant), so that junk does not widen the estimate. ``outlier_distance``
measures each document against the estimate of its group.

Estimates are refined in rounds: every round is one aggregation over all
documents with a fixed number of sums per group, whatever the group's size. One
task never holds a group.

Defined results: null languages and sources form groups of their own; a null
text has no words; languages with fewer than LEAST_JUDGED documents tell nothing about
what is usual in them, so theirs have distance 0; an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from shardline.llm.tables import written
from shardline.llm.words import Words, sliced

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
MARKS = np.isin(np.arange(256), [ord(c) for c in "!?,.;:"])
CONTINUED = (np.arange(256) & 0xC0) == 0x80

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]
#: The part of each group that its estimate rests on.
CORE_SHARE = 0.75
#: Rounds of refinement; estimates hardly move after the third.
ROUNDS = 4
#: How many documents of its own a group needs for its estimate to weigh as much as that of its language.
LANGUAGE_WEIGHT = 100
#: Documents that a language needs to be judged: five for each statistic.
LEAST_JUDGED = 20
#: Spread below which a statistic counts as constant; keeps rare but harmless values from standing out.
LEAST_SPREAD = 0.02


def count_words(words: Words) -> list[np.ndarray]:
    """The COUNTS of each text."""
    data = words.data
    inside = words.inside(np.ones(len(words.starts), bool))
    return [
        np.diff(words.first),
        words.per_text(inside & ~CONTINUED[data], by_byte=True),
        words.per_text(SYMBOLS[data], by_byte=True),
        repeated_lines(words),
        repeated_words(words),
        words.per_text(UPPER[data], by_byte=True),
        words.per_text(MARKS[data], by_byte=True),
    ]


def repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    if not len(words.data):
        return np.zeros(len(words.bounds) - 1, np.int64)
    breaks = np.flatnonzero(words.data == ord("\n"))
    starts = np.unique(np.r_[words.bounds[:-1], breaks + 1])
    starts = starts[starts < len(words.data)]
    ends = np.r_[starts[1:], len(words.data)]
    ends = ends - (words.data[ends - 1] == ord("\n"))
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    _, first = np.unique(np.stack([owner.astype(np.uint64), words.span_hashes(starts, ends)]), axis=1, return_index=True)
    return np.bincount(owner, minlength=len(words.bounds) - 1) - np.bincount(owner[first], minlength=len(words.bounds) - 1)


def repeated_words(words: Words) -> np.ndarray:
    """Words within a run of three that occurs twice or more in the text."""
    runs, whole = words.windows(3)
    salt = words.owner().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(whole)
    _, group, times = np.unique(runs[at] ^ salt[at], return_inverse=True, return_counts=True)
    at = at[times[group] > 1]
    covered = np.zeros(len(runs), bool)
    for step in range(3):
        covered[at + step] = True
    return words.per_text(covered)


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The named columns of ``docs``, with the COUNTS of each text."""
    kept = [c for c in keep if c not in COUNTS]
    types = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {types[c]}" for c in kept] + [f"{c} long" for c in COUNTS])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in sliced(batches, text):
            counts = [pa.array(c, pa.int64()) for c in count_words(words)]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + counts, kept + COUNTS)

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(rows, schema)


def features() -> list[Column]:
    """Statistics on scales where documents of one kind are close to normal."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "word_chars"),
        share("n_upper", "word_chars"),
        share("n_marks", "word_chars"),
    ]


DIMENSIONS = 4


def distance(vector: str, centre: str, precision: str) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    gap = [F.get(vector, F.lit(i)) - F.get(centre, F.lit(i)) for i in range(DIMENSIONS)]
    terms = [
        gap[i] * gap[j] * F.get(precision, F.lit(i * DIMENSIONS + j)) * (1 if i == j else 2)
        for i in range(DIMENSIONS)
        for j in range(i, DIMENSIONS)
    ]
    return sum(terms[1:], terms[0])


def spread_out(upper: np.ndarray) -> np.ndarray:
    """The symmetric matrix with the given upper triangle."""
    out = np.zeros((DIMENSIONS, DIMENSIONS))
    out[np.triu_indices(DIMENSIONS)] = upper
    return out + np.triu(out, 1).T


@F.pandas_udf(ArrayType(DoubleType()))
def covariance(n: pd.Series, sums: pd.Series, products: pd.Series) -> pd.Series:
    """Covariance per group from counts, sums and sums of products, with spreads of at least LEAST_SPREAD."""
    means = [np.asarray(total) / count for count, total in zip(n, sums, strict=True)]
    return pd.Series([
        (spread_out(np.asarray(cross) / count) - np.outer(mean, mean) + np.eye(DIMENSIONS) * LEAST_SPREAD**2).ravel()
        for count, cross, mean in zip(n, products, means, strict=True)
    ])


@F.pandas_udf(ArrayType(DoubleType()))
def inverse(matrices: pd.Series) -> pd.Series:
    return pd.Series([np.linalg.inv(np.reshape(m, (DIMENSIONS, DIMENSIONS))).ravel() for m in matrices])


@F.pandas_udf(DoubleType())
def log_determinant(matrices: pd.Series) -> pd.Series:
    return pd.Series([np.linalg.slogdet(np.reshape(m, (DIMENSIONS, DIMENSIONS)))[1] for m in matrices], dtype=float)


def estimate(rows: DataFrame, *keys: str) -> DataFrame:
    """Centre, covariance and its inverse of ``vector`` per group, with fixed-size sums only."""
    at = [F.get("vector", F.lit(i)) for i in range(DIMENSIONS)]
    sums = F.array(*(F.sum(x) for x in at))
    products = F.array(*(F.sum(at[i] * at[j]) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)))
    found = rows.groupBy(*keys).agg(F.count("*").alias("_n"), sums.alias("_sums"), products.alias("_products"))
    found = found.select(*keys, F.transform("_sums", lambda s: s / F.col("_n")).alias("centre"), covariance("_n", "_sums", "_products").alias("covariance"))
    return found.withColumn("precision", inverse("covariance"))


def first_guesses(described: DataFrame) -> DataFrame:
    """Two starts per group around its medians: distances as they are, and each statistic divided by its spread."""
    at = [F.percentile_approx(F.get("vector", F.lit(i)), F.array(*map(F.lit, (0.25, 0.5, 0.75)))) for i in range(DIMENSIONS)]
    quartiles = described.groupBy("group").agg(F.array(*at).alias("_q"))
    weight = lambda i: F.pow(F.greatest(F.get(F.get("_q", F.lit(i)), F.lit(2)) - F.get(F.get("_q", F.lit(i)), F.lit(0)), F.lit(LEAST_SPREAD)), F.lit(-2.0))
    diagonal = lambda value: F.array(*(value(i // DIMENSIONS) if i % (DIMENSIONS + 1) == 0 else F.lit(0.0) for i in range(DIMENSIONS**2)))
    starts = F.array(diagonal(lambda i: F.lit(1.0)), diagonal(weight))
    return quartiles.select("group", F.transform("_q", lambda q: F.get(q, F.lit(1))).alias("centre"), F.posexplode(starts).alias("start", "precision"))


def robust_fit(described: DataFrame) -> DataFrame:
    """(group, centre, covariance) of the rows with a ``vector``, by concentration steps.

    Each round takes the CORE_SHARE of a group closest to its last centre, and
    estimates from these. The core's covariance is too narrow for the whole
    group, so it is widened until the median document has distance 1.
    """
    fitted = written(first_guesses(described))
    own = ["group", "start"]
    for _ in range(ROUNDS):
        near = described.join(fitted, "group").withColumn("_d", distance("vector", "centre", "precision"))
        limits = written(near.groupBy(*own).agg(F.percentile_approx("_d", F.lit(CORE_SHARE)).alias("_limit")))
        core = near.select(*own, "vector", "_d").join(limits, own).filter("_d <= _limit")
        fitted = written(estimate(core, *own))
    best = fitted.withColumn("_size", log_determinant("covariance")).groupBy("group")
    best = written(best.agg(F.min_by(F.struct("centre", "covariance", "precision"), F.struct("_size", "start")).alias("_best")).select("group", "_best.*"))
    near = described.join(best, "group").withColumn("_d", distance("vector", "centre", "precision"))
    scales = near.groupBy("group").agg(F.greatest(F.percentile_approx("_d", F.lit(0.5)), F.lit(1e-6)).alias("_scale"))
    widened = F.transform("covariance", lambda c: c * F.col("_scale"))
    return written(best.join(scales, "group").select("group", "centre", widened.alias("covariance")))


def leaning(fitted: DataFrame, sizes: DataFrame) -> DataFrame:
    """(group, centre, precision) of the groups in ``sizes`` (group, language, n), each between its own estimate and its language's.

    The mixture has the covariance of both parts and of the gap between their
    centres, so a group that differs from its language widens it. Where the language is too small
    to be judged, ``precision`` is null.
    """
    totals = sizes.groupBy("language").agg(F.sum("n").alias("_total"))
    whole = fitted.select(F.col("group").alias("language"), F.col("centre").alias("_c"), F.col("covariance").alias("_v"))
    both = sizes.join(totals, "language").join(fitted, "group").join(whole, "language")
    part = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    gap = lambda i: F.get("centre", F.lit(i)) - F.get("_c", F.lit(i))
    mixed = [part * F.get("covariance", F.lit(k)) + (1 - part) * F.get("_v", F.lit(k)) + part * (1 - part) * gap(k // DIMENSIONS) * gap(k % DIMENSIONS)
             for k in range(DIMENSIONS**2)]
    centre = [part * F.get("centre", F.lit(i)) + (1 - part) * F.get("_c", F.lit(i)) for i in range(DIMENSIONS)]
    both = both.select("group", "_total", F.array(*centre).alias("centre"), F.array(*mixed).alias("_mixed"))
    return both.select("group", "centre", F.when(F.col("_total") >= LEAST_JUDGED, inverse("_mixed")).alias("precision"))


def outlier_distance(described: DataFrame, group: list[str]) -> DataFrame:
    """Add ``distance``: how far each document lies from the core of its group, 1 being the median document.

    The first column of ``group`` is the language, on whose estimate its small groups lean.
    ``described`` has the COUNTS and should be a written table, as it is read
    several times.
    """
    name = lambda kind, columns: F.concat(F.lit(kind), F.to_json(F.struct(*columns)))
    rows = described.withColumn("group", name("part", group)).withColumn("language", name("whole", group[:1])).withColumn("vector", F.array(*features()))
    sizes = written(rows.groupBy("group", "language").agg(F.count("*").alias("n")))
    fitted = robust_fit(rows.select(F.explode(F.array("group", "language")).alias("group"), "vector"))
    measured = rows.join(written(leaning(fitted, sizes)), "group")
    return measured.withColumn("distance", F.coalesce(distance("vector", "centre", "precision"), F.lit(0.0))).drop("group", "language", "vector", "centre", "precision")
