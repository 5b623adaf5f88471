"""Phrases of several words that belong together, counted in stripes.

A stripe belongs to a prefix of up to three words and counts every word that
follows it: ``stripes`` holds an entry (lang, prefix, next, n) for each. Tasks
count in such stripes and send whole stripes, many to a row; Spark merges them element by
element. Long stripes are sent in parts, so a prefix as common as "the" never lies in one task. The
stripes give all that scoring needs: how often a phrase occurs, how often its
parts do, and its most frequent longer phrase.

Stripes are built for one length after the other. A phrase can only be frequent if
the shorter ones inside it are, so the next pass counts only what the last one
left. What that is goes to the tasks as a bit table of bounded size; it may let
other phrases pass, which the exact counts then drop.

Defined results: a null text has no words; a null language reads ``und``; phrases
do not cross the marks .,;:!? or line ends; an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardline.llm.tables import written
from shardline.llm.words import mix

#: Lower-cases A to Z and turns what ends a piece of text into a byte that UTF-8 never has.
BREAK = b"\xff"
PLAIN = bytes(BREAK[0] if b in b".,;:!?\n\v\f\r" else b for b in bytes(range(256)).lower())
#: Text counted at once, in bytes; its arrays take about 20 times as much.
SLICE_BYTES = 1 << 21
#: Different words, and different phrases, that a task holds before it hands its stripes on. Word numbers take 21 bits.
HELD_WORDS, HELD_PHRASES = 400_000, 1_000_000
WORD_BITS = 21
#: Stripes as tasks send them: many to a row, their entries joined by line ends. A checksum deals them to PACKS rows,
#: so that equal ones meet; the stripe of a prefix is cut into parts, as that of a very common one would be long.
PACKED = pa.schema([("pack", pa.int32()), ("lang", pa.string()), ("prefix", pa.string()), ("next", pa.string()), ("n", pa.list_(pa.int64()))])
PACKS, STRIPE_PARTS = 4096, 16
#: Bits for each frequent phrase in the table sent to the tasks, and the most bits it has (16 MB).
BITS_EACH, MOST_BITS = 16, 1 << 27
#: Largest number that names part of a language's phrases while the best are looked for.
PARTS = 64


def phrase_code(words: list[np.ndarray], start: int | np.ndarray) -> np.ndarray:
    """A 64-bit number for each phrase, from the checksums of its words and its language."""
    code = np.uint64(start)
    for word in words:
        code = mix((code + word) * np.uint64(0x9E3779B97F4A7C15))
    return code


def frequent_bits(stripes: DataFrame) -> np.ndarray:
    """A bit table of the phrases in the stripes, in 64-bit words: the bit at the code of each is set."""
    size = min(1 << (BITS_EACH * stripes.count() + 64).bit_length(), MOST_BITS)

    @F.arrow_udf("bigint")
    def place(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        start = np.array([crc32(x.encode()) for x in langs.to_pylist()], np.uint64)
        words = np.array([[crc32(w) for w in p.encode().split(b" ")] for p in phrases.to_pylist()], np.uint64)
        return pa.array((phrase_code(list(words.T), start) % np.uint64(size)).astype(np.int64))

    at = stripes.select(place("lang", phrase()).alias("_at"))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(_at % 64 as int))"))
    found = at.groupBy(F.shiftright("_at", 6).alias("_word")).agg(bits.alias("_bits")).toArrow()
    table = np.zeros(size // 64, np.uint64)
    table[found["_word"].to_numpy()] = found["_bits"].to_numpy().view(np.uint64)
    return table


def is_set(table: np.ndarray, code: np.ndarray) -> np.ndarray:
    code = code % np.uint64(len(table) * 64)
    return (table[code >> np.uint64(6)] >> (code & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase() -> Column:
    """The whole phrase of a stripe's entry."""
    return F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")


class Vocabulary:
    """Numbers the words of one language as they come; 0 stands for breaks and words that are too rare."""

    def __init__(self, lang: str, frequent: np.ndarray | None):
        self.start, self.frequent = crc32(lang.encode()), frequent
        self.numbers, self.words, self.codes = {BREAK: 0}, [b""], [0]

    def number(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.numbers))
        codes = np.fromiter(map(crc32, new), np.uint64, len(new))
        if self.frequent is not None:
            known = is_set(self.frequent, phrase_code([codes], self.start))
            new, codes = list(compress(new, known)), codes[known]
        self.numbers.update(zip(new, count(len(self.words))))
        self.words += new
        self.codes += codes.tolist()
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))


@dataclass
class Stripes:
    """Counts the phrases of ``length`` words in texts of one language.

    ``held`` has three rows: the word numbers of each prefix in one integer, the number of the word after it, and their count.
    """

    lang: str
    length: int
    frequent: list[np.ndarray]
    total: int = 0

    def __post_init__(self):
        self.vocabulary = Vocabulary(self.lang, self.frequent[0] if self.frequent else None)
        self.held = np.zeros((3, 0), np.int64)

    def add(self, texts: list[bytes]) -> None:
        words = BREAK.join(texts).translate(PLAIN).replace(BREAK, b" \xff ").split()
        numbers = self.vocabulary.number(words)
        self.total += int(np.count_nonzero(numbers)) if self.length == 1 else 0
        shown = [numbers[i : len(numbers) - self.length + 1 + i] for i in range(self.length)]
        whole = np.logical_and.reduce([n > 0 for n in shown])
        if self.length > 2:
            codes = np.array(self.vocabulary.codes, np.uint64)[numbers]
            parts = [codes[i : len(codes) - self.length + 2 + i] for i in range(self.length - 1)]
            known = is_set(self.frequent[-1], phrase_code(parts, self.vocabulary.start))
            whole &= known[:-1] & known[1:]
        prefix = np.zeros(int(whole.sum()), np.int64)
        for n in shown[:-1]:
            prefix = prefix << WORD_BITS | n[whole]
        self.held = added_up(np.c_[self.held, added_up(np.stack([prefix, shown[-1][whole], np.ones_like(prefix)]))])

    def full(self) -> bool:
        return len(self.vocabulary.words) > HELD_WORDS or self.held.shape[1] > HELD_PHRASES

    def rows(self) -> pa.RecordBatch:
        """The stripes as PACKED rows."""
        prefix, after, n = self.held
        codes = np.array(self.vocabulary.codes, np.uint64)
        own = [prefix >> WORD_BITS * i & (1 << WORD_BITS) - 1 for i in range(self.length - 2, -1, -1)]
        part = codes[after] % np.uint64(STRIPE_PARTS) if own else codes[after]
        pack = (phrase_code([*(codes[w] for w in own), part], self.vocabulary.start) % np.uint64(PACKS)).astype(np.int32)
        order = np.argsort(pack, kind="stable")
        pack = pack[order]
        first = np.flatnonzero(np.r_[True, pack[1:] != pack[:-1]][: len(pack)])
        bounds = pa.array(np.r_[first, len(pack)], pa.int32())
        words = pa.array(self.vocabulary.words, pa.binary()).cast(pa.string())
        joined = lambda values: pc.binary_join(pa.ListArray.from_arrays(bounds, values), "\n")
        names = pc.binary_join_element_wise(*(words.take(pa.array(w[order])) for w in own), " ") if own else pa.array([""] * len(pack), pa.string())
        columns = [pa.array(pack[first]), pa.array([self.lang] * len(first), pa.string()), joined(names),
                   joined(words.take(pa.array(after[order]))), pa.ListArray.from_arrays(bounds, pa.array(n[order]))]
        return pa.RecordBatch.from_arrays(columns, schema=PACKED)


def added_up(held: np.ndarray) -> np.ndarray:
    """(prefix, next, n) sorted, with the counts of equal phrases added up."""
    held = held[:, np.lexsort(held[1::-1])]
    new = np.flatnonzero(np.r_[True, (held[:2, 1:] != held[:2, :-1]).any(0)][: held.shape[1]])
    return np.r_[held[:2, new], [np.add.reduceat(held[2], new)]] if len(new) else held


def stripes(docs: DataFrame, length: int, frequent: list[np.ndarray]) -> DataFrame:
    """(lang, prefix, next, n) for the phrases of ``length`` words whose parts may be frequent.

    ``frequent`` has a bit table for each shorter length. For single words, which have the empty prefix, a null ``next`` counts all words of the language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[str, Stripes] = {}
        for lang, texts in slices(batches):
            counter = own.setdefault(lang, Stripes(lang, length, shared.value))
            counter.add(texts)
            if counter.full() or sum(len(c.vocabulary.words) for c in own.values()) > 2 * HELD_WORDS:
                yield from emitted(own)
        yield from emitted(own)

    def emitted(own: dict[str, Stripes]) -> Iterator[pa.RecordBatch]:
        for lang, counter in own.items():
            yield counter.rows()
            if counter.total:
                yield pa.RecordBatch.from_pylist([{"pack": 0, "lang": lang, "prefix": "", "next": "", "n": [counter.total]}], PACKED)
        own.clear()

    packs = docs.mapInArrow(counted, "pack int, lang string, prefix string, next string, n array<long>").repartition("pack")
    each = lambda name: F.split(name, "\n", -1).alias(name)
    entries = packs.select("pack", "lang", F.inline(F.arrays_zip(each("prefix"), each("next"), "n")))
    merged = entries.groupBy("pack", "lang", "prefix", "next").agg(F.sum("n").alias("n"))
    return merged.select("lang", "prefix", F.nullif("next", F.lit("")).alias("next"), "n")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, about SLICE_BYTES at a time."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            name, text = lang.as_py(), text.as_py()
            waiting.setdefault(name, []).append(text)
            sizes[name] = sizes.get(name, 0) + len(text)
            if sizes[name] > SLICE_BYTES:
                yield name, waiting.pop(name)
                del sizes[name]
    yield from waiting.items()


def frequent_phrases(docs: DataFrame, text: str, lang: str, longest: int, least: int) -> tuple[list[DataFrame], DataFrame]:
    """The stripes of every length up to ``longest`` with counts of at least ``least``, and the number of words per language."""
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    levels, frequent = [], []
    for length in range(1, longest + 1):
        kept = written(stripes(rows, length, frequent).filter((F.col("n") >= least) | F.col("next").isNull()))
        levels.append(kept.filter("next is not null"))
        if length == 1:
            totals = kept.filter("next is null").select("lang", F.col("n").alias("total"))
        if length < longest:
            frequent.append(frequent_bits(levels[-1]))
    return levels, totals


def candidates(levels: list[DataFrame], scale: int, most_contained: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two words and more that no longer one accounts for.

    A phrase is looked at once for each length: its prefix and its rest are the
    phrases of the length before, whose counts from either end it takes over.
    """
    found, shorter = [], None
    for at, level in enumerate(levels):
        now = level.select("lang", "prefix", phrase().alias("phrase"), F.col("n").alias("a"))
        if at == 0:
            shorter = now.select("lang", "phrase", F.array("a").alias("heads"), F.array("a").alias("tails"))
            continue
        now = now.withColumn("rest", F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
        head = shorter.select("lang", F.col("phrase").alias("prefix"), "heads")
        tail = shorter.select("lang", F.col("phrase").alias("rest"), "tails")
        now = now.join(head, ["lang", "prefix"]).join(tail, ["lang", "rest"])
        now = written(now.withColumn("heads", F.array_append("heads", F.col("a"))).withColumn("tails", F.array_append("tails", F.col("a"))))
        found.append(now)
        shorter = now.select("lang", "phrase", "heads", "tails")
    scored = []
    for at, now in enumerate(found):
        cuts = [cut(at + 2, k, scale) for k in range(1, at + 2)]
        now = now.select("lang", "phrase", "a", F.array_min(F.array(*cuts)).alias("cut"))
        if at + 1 < len(found):
            # What holds a phrase holds it with one more word on a side, at least as often.
            longer = found[at + 1].select("lang", "a", F.explode(F.array("prefix", "rest")).alias("phrase"))
            longest = longer.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
            now = now.join(longest, ["lang", "phrase"], "left").filter(F.expr(f"_longer is null or 100 * _longer < {int(most_contained)} * a")).drop("_longer")
        scored.append(now.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    out = scored[0]
    for more in scored[1:]:
        out = out.unionByName(more)
    return out


def cut(length: int, k: int, scale: int) -> Column:
    """Score of a phrase cut after ``k`` words; in decimals, as the product may need more than 64 bits."""
    left, right = f"get(heads, {k - 1})", f"get(tails, {length - k - 1})"
    score = F.expr(f"cast(a as decimal(19,0)) * {int(scale)} div (cast({left} as decimal(19,0)) + {right})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.expr(left).alias("l"), F.expr(right).alias("r"))


def best_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30,
                 scale: int = 2_000_000, most_contained: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts whose cut scores
    lowest, ``n`` all words. The score is ``scale * a / (l + r)``. A phrase is left
    out where a longer frequent one occurs ``most_contained`` percent as often.
    """
    levels, totals = frequent_phrases(docs, text, lang, longest, least)
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    place = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    scored = candidates(levels, scale, most_contained).withColumn("_place", place("lang", part)).filter(F.col("_place") <= top)
    ranked = scored.withColumn("rank", place("lang").cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
