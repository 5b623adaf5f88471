"""Personal data in texts: known formats, and further identifiers found by the words before them.

Formats (``known_spans``) find e-mail addresses, IP addresses, payment cards and
phone numbers. They are the seeds of a bootstrap (``learned_spans``): the words
before a seed are lexical patterns, which other strings full of digits follow
too. Patterns and strings form a graph. Each round scores a pattern by how many
of its strings are known to be of one kind, then a string by its best pattern.
Strings after patterns that nearly always precede one kind count as that kind.

Everything runs as Spark SQL expressions and joins; no text leaves the JVM.

Defined results: a null text has no spans; spans count code points, the end
exclusive; spans of one kind never overlap; learned spans never overlap known ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.tables import written

#: Formats by kind, in the order that spans at one place are listed. The
#: look-behinds only keep the search from starting again within a run of
#: characters that it has already refused.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

SPANS = "array<struct<start: int, order: int, end: int, kind: string, value: string, before: string>>"

#: Words with at least six digits, which may be identifiers of an unknown format.
CANDIDATE = r"(?<!\S)(?:[^\s0-9]*+[0-9]){6}\S*+"
BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Characters before a span in which its pattern is sought.
CONTEXT_CHARS = 40
#: Matches whose places are summed up together.
BLOCK_MATCHES = 256
#: Different strings of one kind, and their share of all that follow it, from which a pattern is trusted.
LEAST_SUPPORT, LEAST_CONFIDENCE = 3, 0.8
ROUNDS = 3


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern from left to right, as an array of (start, end, value, before).

    ``before`` is the end of what precedes it: the last match and the text since.
    Only neighbouring parts are put together, as cutting them from the whole text
    would take time with the square of a text's length.
    """
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))

    def place(parts: Column) -> Column:
        sizes = F.struct(
            parts["values"].alias("values"),
            parts["gaps"].alias("gaps"),
            F.zip_with(parts["gaps"], parts["values"], lambda g, v: F.length(g) + F.coalesce(F.length(v), F.lit(0))).alias("steps"),
        )

        def total(p: Column, first: Column, count: Column) -> Column:
            return F.aggregate(F.slice(p["steps"], first + 1, count), F.lit(0), lambda a, b: a + b)

        def one(p: Column, blocks: Column, value: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK_MATCHES).cast("int")
            end = F.get(blocks, block) + total(p, block * BLOCK_MATCHES, i % BLOCK_MATCHES + 1)
            before = F.concat(F.coalesce(F.get(p["values"], i - 1), F.lit("")), F.get(p["gaps"], i))
            return F.struct(
                (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before")
            )

        def all_of(p: Column) -> Column:
            last = F.floor(F.size(p["values"]) / BLOCK_MATCHES).cast("int")
            blocks = F.transform(F.sequence(F.lit(0), last), lambda b: total(p, F.lit(0), b * BLOCK_MATCHES))
            return bind(blocks, lambda own: F.transform(p["values"], lambda v, i: one(p, own, v, i)))

        return bind(sizes, all_of)

    return bind(found, place)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits carry a valid check digit."""

    def total(figures: Column) -> Column:
        doubled = lambda x, i: F.when(i % 2 == 1, x * 2 - F.when(x > 4, 9).otherwise(0)).otherwise(x)
        return F.aggregate(F.transform(figures, doubled), F.lit(0), lambda a, b: a + b)

    return total(F.transform(F.split(F.reverse(digits(value)), ""), lambda d: d.cast("int"))) % 10 == 0


def known_spans(text: Column) -> Column:
    """Spans in a known format, as an array of (start, order, end, kind, value) by start and kind."""
    has_digit = text.rlike("[0-9]{2}|[0-9][.\\x20-][0-9]")
    checks = [
        (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        (IP, has_digit, lambda v: v.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")),
        (CARD, has_digit, passes_luhn),
        (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(digits(v)).between(9, 15)),
    ]
    parts = []
    for order, (kind, (pattern, possible, valid)) in enumerate(zip(KINDS, checks, strict=True)):
        parts.append(F.when(possible, _labelled(matches(text, pattern), order, kind, valid)).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*parts))


def _labelled(found: Column, order: int, kind: str, valid: Callable[[Column], Column]) -> Column:
    """The matches that pass a check, as SPANS."""
    fields = lambda m: [m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"), m["before"].alias("before")]
    return F.transform(F.filter(found, lambda m: valid(m["value"])), lambda m: F.struct(*fields(m)))


def with_context(spans: Column) -> Column:
    """Add to each span its patterns: the last word before it, and the last two."""

    def patterns(span: Column) -> Column:
        words = lambda count: F.regexp_extract(F.lower(span["before"]), rf"((?:\S+\s+){{{count - 1}}}\S+)\s*$", 1)
        return F.filter(F.array(words(1), words(2)), lambda p: p != "")

    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), patterns(s).alias("patterns")))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def row_digest() -> Column:
    """Tells rows apart by id and text, so that rows which share an id, or have none, keep their own spans."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))


def find_spans(docs: DataFrame) -> DataFrame:
    """(digest, doc_id, known, seeds, others) for rows (doc_id, text): known spans, their patterns, and further candidates with theirs."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        row_digest().alias("digest"),
        F.col("doc_id").cast("long"),
        bind(
            F.struct(text.alias("text")),
            lambda row: bind(
                known_spans(row["text"]),
                lambda known: F.struct(
                    known.alias("known"),
                    with_context(known).alias("seeds"),
                    with_context(
                        F.filter(
                            F.when(row["text"].rlike("[0-9]"), matches(row["text"], CANDIDATE)).otherwise(F.array()),
                            lambda c: ~overlaps(c, known),
                        ),
                    ).alias("others"),
                ),
            ),
        ).alias("found"),
    )
    return written(found).select("digest", "doc_id", "found.*")


def learned_kinds(found: DataFrame) -> DataFrame:
    """(value, kind) for strings of no known format that trusted patterns mark as one kind of personal data."""
    seeds = found.select(F.explode(F.arrays_zip("seeds", "known")).alias("s"))
    seeds = seeds.select(F.col("s.seeds.value").alias("value"), F.col("s.known.kind").alias("seed"), F.explode("s.seeds.patterns").alias("pattern"))
    others = found.select(F.explode("others").alias("s")).select("s.value", F.lit(None).cast("string").alias("seed"), F.explode("s.patterns").alias("pattern"))
    edges = written(seeds.unionByName(others).distinct())
    sizes = written(edges.groupBy("pattern").agg(F.countDistinct("value").alias("strings")))
    known = edges.filter("seed is not null").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    scores = known
    for _ in range(ROUNDS):
        backed = edges.select("pattern", "value").distinct().join(scores, "value").groupBy("pattern", "kind")
        patterns = backed.agg(F.sum("score").alias("sum"), F.count("*").alias("support")).join(sizes, "pattern")
        patterns = patterns.withColumn("confidence", F.col("sum") / F.col("strings"))
        trusted = written(patterns.filter((F.col("support") >= LEAST_SUPPORT) & (F.col("confidence") >= LEAST_CONFIDENCE)))
        reached = edges.filter("seed is null").join(trusted.select("pattern", "kind", "confidence"), "pattern")
        best = reached.groupBy("value").agg(F.max(F.struct(F.col("confidence").alias("score"), "kind")).alias("best"))
        learned = written(best.select("value", "best.kind", "best.score"))
        scores = known.unionByName(learned)
    return learned.select("value", "kind")


def learned_spans(found: DataFrame) -> DataFrame:
    """(digest, learned): the spans that the bootstrap adds to each row, as an array of (start, order, end, kind)."""
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    places = found.select("digest", F.explode("others").alias("s")).select("digest", "s.start", "s.end", "s.value")
    spans = places.join(learned_kinds(found), "value").select("digest", F.struct("start", order.alias("order"), "end", "kind").alias("span"))
    return written(spans.groupBy("digest").agg(F.collect_set("span").alias("learned")))


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:end, by start and kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, spans) for rows (doc_id, text): spans in a known format, and all spans, as (start, order, end, kind)."""
    found = find_spans(docs)
    plain = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    all_spans = F.concat("known", F.coalesce("learned", F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")))
    rows = found.select("digest", "doc_id", plain.alias("known")).join(learned_spans(found), "digest", "left")
    return rows.select("doc_id", "known", F.array_sort(all_spans).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a span that begins inside an earlier one is merged into it."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.when(span["start"] >= state["at"], F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["done"], mark).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; null texts stay null."""
    learned = learned_spans(find_spans(docs))
    place = lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))

    def mask(text: Column, more: Column) -> Column:
        known = F.transform(known_spans(text), place)
        return bind(F.array_sort(F.concat(known, F.coalesce(more, F.array().cast(learned.schema["learned"].dataType)))),
                    lambda spans: F.when(F.size(spans) > 0, masked(text, spans)).otherwise(text))

    rows = docs.select(row_digest().alias("digest"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(learned, "digest", "left")
    return rows.select(*[mask(F.col("row.text"), F.col("learned")).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
