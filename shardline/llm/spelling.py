"""Spelling variants: words that differ by one letter, each led back to the form that most texts use.

Every prefix of a word is a node of a forward trie, every suffix one of a
reversed trie. A word skips its letter i by the pair (node before i, node after
i), and has room for one more letter at i by the pair (node before i, node from
i on). Two words that skip the same pair differ by one replaced letter. A word
that skips what another has room for is the other one with a letter added. So one
join on pairs of integers finds all neighbours, and only those: a pair is shared
by one word with room and at most as many skips as there are letters, however
large the vocabulary.

A node's number is computed from the letters on its path, so tasks number alike
without a pass over the tries. Should two paths ever get one number, the
words themselves are compared in the end.

Defined results: a null text has no words; repeated rows count each time; words
of any length are joined, in space that grows with their length; an empty table
gives no words.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shardline.llm.tables import written

LETTERS = "a-zÀ-ÿ"
#: Different words that a task counts before it hands them on (about 50 MB).
COUNTED_WORDS = 400_000
#: Node numbers are polynomials of the letters modulo this prime.
PRIME, BASE = (1 << 61) - 1, 1_390_671_161_567_216_917


def word_counts(docs: DataFrame, text: str, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) for runs of Latin letters, A to Z lower-cased, that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(run.findall((value.as_py() or b"").lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    # As bytes, since those lower-case A to Z only.
    parts = docs.select(F.col(text).cast("binary")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def node_numbers(letters: str) -> list[int]:
    """The number of the trie node of every prefix, from the empty one to the whole word."""
    return list(itertools.accumulate(map(ord, letters), lambda node, letter: (node * BASE + letter) % PRIME, initial=1))


def trie_pairs(words: DataFrame) -> DataFrame:
    """(id, before, after, skips, last) for each letter that a word can skip and each place where it has room.

    ``last`` marks the last of several equal letters in a row: skipping any of
    them leaves the same word, which is to count once.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                columns: list[list] = [[], [], [], [], []]
                for i, word in zip(batch["id"][at : at + 2000].to_pylist(), batch["word"][at : at + 2000].to_pylist(), strict=True):
                    before, after, n = node_numbers(word), node_numbers(word[::-1])[::-1], len(word)
                    last = [a != b for a, b in zip(word, word[1:], strict=False)] + [True]
                    for column, values in zip(columns, (
                        [i] * (2 * n + 1), before[:-1] + before, after[1:] + after, [True] * n + [False] * (n + 1), last + [False] * (n + 1),
                    ), strict=True):
                        column += values
                types = [pa.int64()] * 3 + [pa.bool_()] * 2
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["id", "before", "after", "skips", "last"])

    return words.select("id", "word").mapInArrow(pairs, "id long, before long, after long, skips boolean, last boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two words that differ by one letter, in both directions.

    ``words`` has different words, each with an ``id`` of its own.
    """
    pairs = written(trie_pairs(words))
    one, other = pairs.filter("skips").alias("one"), pairs.alias("other")
    replaced = F.expr("other.skips and one.id < other.id")
    added = F.expr("not other.skips and one.last and one.id <> other.id")
    met = one.join(other, ["before", "after"]).filter(replaced | added).select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))
    named = lambda key, word, n: words.select(F.col("id").alias(key), F.col("word").alias(word), F.col("n").alias(n))
    both = written(met.join(named("a", "word", "n"), "a").join(named("b", "near", "near_n"), "b").filter(one_apart("word", "near")).drop("a", "b"))
    return both.unionByName(both.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


@F.arrow_udf(BooleanType())
def one_apart(words: pa.Array, others: pa.Array) -> pa.Array:
    """Whether two different words are equal but for one letter replaced, added or left out; takes time in line with their length."""

    def apart(a: str, b: str) -> bool:
        start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a != b and any(a[start + i :] == b[start + j :] for i, j in ((1, 1), (0, 1), (1, 0)))

    return pa.array(map(apart, words.to_pylist(), others.to_pylist()), pa.bool_())


def with_forms(words: DataFrame, times: float) -> DataFrame:
    """Add ``n_near``, ``form`` and ``form_n`` to (word, n): the most frequent neighbour, if it is ``times`` as frequent."""
    words = written(words.withColumn("id", F.monotonically_increasing_id()))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    leads = -F.col("_best.less") >= F.col("n") * times
    return words.drop("id").join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("_best.near")).alias("form"),
        F.when(leads, -F.col("_best.less")).alias("form_n"),
    )


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where the forms of a word lead in the end.

    Each form is several times as frequent as the word before it, so chains are
    short and never return. Every round doubles the steps that are followed.
    """
    words = written(words)
    steps = written(words.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = written(steps.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        steps = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, times: float = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for the frequent words of the texts.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of
    them, the first in code point order if several are, where it is at least ``times`` as
    frequent as the word; ``root`` is what forms lead to, or the word itself.
    """
    return with_roots(with_forms(word_counts(docs, text, least_letters, least_count), times))
