"""Finding and sanitising personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Each distinct
value is an entity to protect. How strongly a term reveals an entity is estimated from the
corpus: with P(e) the share of texts holding the entity and P(e|t) its share among the texts
holding the term, the term discloses

    log2(P(e|t) / P(e)) / log2(1 / P(e))

of the entity's information. In the documents that hold the entity, terms disclosing at
least DISCLOSURE of it are sanitised too: a term with digits is generalised (every digit
becomes 0), any other is removed. Most entities stand in one text or two, so none is too rare:
a word found nowhere else leads back to the text, and so to the entity. Equal texts count once,
as copies are no further evidence. All statistics cover all documents; every step is a
DataFrame operation.

A NULL text counts as empty. Rows that repeat a doc_id share their revealing terms; a row
without doc_id gets pattern findings only. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import written
from churnlens.sources.tables import read_table
from churnlens.workspace import broadcast_if_small

DISCLOSURE = 0.9

# Each pattern is tried at the start of a run of its characters, or where the last match
# ended, and never gives characters back, so a long run is read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+"
# 16 to 19 digits, each after at most one blank or hyphen, with no further digit on either side.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

TERM = r"\p{L}\p{N}"
KINDS = ["email", "ip", "card", "phone"]

SPANS = "array<struct<start: int, end: int, value: string>>"


def end_of_last(spans: Column) -> Column:
    return F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0))


def pattern_spans(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of every match, leftmost first and without overlap."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def following(done: Column, value: Column, gap: Column) -> Column:
        start = end_of_last(done) + gap
        return F.array_append(done, F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))

    pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, F.lit(1), F.size(values)).alias("gap"))
    found = F.aggregate(pairs, F.array().cast(SPANS), lambda done, x: following(done, x["value"], x["gap"]).cast(SPANS))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of value pass the checksum of card numbers."""
    from_right = F.transform(F.split(F.reverse(digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(from_right, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def personal_spans(text: Column) -> dict[str, Column]:
    """The valid spans of each kind."""
    return {
        "email": pattern_spans(text, EMAIL),
        "ip": F.filter(pattern_spans(text, IP), lambda s: s["value"].rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        "card": F.filter(pattern_spans(text, CARD), lambda s: passes_luhn(s["value"])),
        "phone": F.filter(pattern_spans(text, PHONE), lambda s: F.length(digits(s["value"])).between(8, 15)),
    }


def terms_of(text: Column) -> Column:
    """The distinct lower-case words of letters and digits in a text."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), f"[^{TERM}]+")), "")


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Per document: doc_id, the spans of each kind, and the spans of terms that reveal them (`term`)."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *(s.alias(k) for k, s in personal_spans(F.col("text")).items()))
    any_span = F.greatest(*(F.size(k) for k in KINDS)) > 0
    # Texts are kept only where they are needed again.
    found = written(found.withColumn("text", F.when(any_span, F.col("text"))), "personal_data")
    revealing = revealing_terms(docs, found, disclosure)
    pattern = F.concat(F.lit(rf"(?iu)(?<![{TERM}])(?:"), F.array_join("terms", "|"), F.lit(rf")(?![{TERM}])"))
    term_spans = F.when(F.col("terms").isNotNull(), outside(pattern_spans(F.col("text"), pattern), [F.col(k) for k in KINDS]))
    return found.join(revealing, "doc_id", "left").select(
        "doc_id", *KINDS, F.coalesce(term_spans, F.array().cast(SPANS)).alias("term")
    )


def of_each(kind: str, made: Callable[[Column, str], Column]) -> Column:
    """The array of made(span, kind) for the spans in column `kind`."""
    return F.transform(kind, lambda s: made(s, kind))


def outside(spans: Column, others: list[Column]) -> Column:
    """The spans that overlap none of the others."""
    taken = F.concat(*others)
    return F.filter(spans, lambda s: ~F.exists(taken, lambda o: (s["start"] < o["end"]) & (o["start"] < s["end"])))


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: float) -> DataFrame:
    """doc_id and the terms that disclose an entity of that document."""
    texts = with_key(docs.select(F.coalesce("text", F.lit("")).alias("text")))
    repeated = written(texts.groupBy("text_key").agg(F.count("*").alias("copies")).filter("copies > 1"), "repeated_texts")
    repeated = broadcast_if_small(repeated)

    # Each of n equal texts counts 1/n, so that texts themselves need not be brought together.
    def shared(rows: DataFrame) -> DataFrame:
        return rows.join(repeated, "text_key", "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1)))

    values = F.concat(*(of_each(kind, lambda s, kind: F.concat(F.lit(f"{kind}:"), F.lower(s["value"]))) for kind in KINDS))
    personal = found.filter("text IS NOT NULL").select("doc_id", "text", F.array_distinct(values).alias("entities"))
    holders = shared(with_key(personal)).select("doc_id", "text", "share", F.explode("entities").alias("entity"))
    held = holders.select("doc_id", "share", "entity", F.explode(terms_of(F.col("text"))).alias("term"))
    number = F.round(F.sum("share"))
    entities = holders.groupBy("entity").agg(number.alias("entity_texts"))
    together = held.groupBy("entity", "term").agg(number.alias("both"))
    everywhere = shared(texts).select("share", F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").agg(number.alias("term_texts"))
    extra = repeated.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("extra"))
    total = docs.agg(F.count("*").alias("rows")).join(F.broadcast(extra)).select(F.greatest(F.col("rows") - F.col("extra"), F.lit(2)).alias("texts"))

    # No entity is rarer than one text, so weaker terms disclose none; most pairs end here.
    possible = F.log2(F.col("both") / F.col("term_texts")) >= (disclosure - 1) * F.log2("texts") - 1e-9
    candidates = together.join(everywhere, "term").join(F.broadcast(total)).filter(possible)
    information = F.log2(F.col("texts") / F.col("entity_texts"))
    disclosed = F.log2(F.col("both") * F.col("texts") / F.col("term_texts") / F.col("entity_texts"))
    # An entity that every text holds has no information to disclose.
    strong = (information > 0) & (disclosed >= disclosure * information)
    pairs = written(candidates.join(entities, "entity").filter(strong).select("entity", "term"), "revealing_terms")
    revealed = held.filter("doc_id IS NOT NULL").select("doc_id", "entity", "term").join(pairs, ["entity", "term"])
    return revealed.groupBy("doc_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def with_key(texts: DataFrame) -> DataFrame:
    """texts with a short text_key that only equal texts share."""
    return texts.withColumn("text_key", F.unhex(F.md5("text")))


def sanitized(text: Column, spans: dict[str, Column]) -> Column:
    """text with each finding replaced by its kind in angle brackets and each term generalised or removed.

    Of overlapping spans the first counts.
    """

    def replacement(kind: str, value: Column) -> Column:
        if kind != "term":
            return F.lit(f"<{kind.upper()}>")
        return F.when(value.rlike("[0-9]"), F.regexp_replace(value, "[0-9]", "0")).otherwise("")

    def replaced(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"], s["end"], replacement(kind, s["value"]).alias("value"))).cast(SPANS)

    def appended(done: Column, span: Column) -> Column:
        return F.when(span["start"] >= end_of_last(done), F.array_append(done, span)).otherwise(done).cast(SPANS)

    marked = F.array_sort(F.concat(*(replaced(kind, found) for kind, found in spans.items())))
    apart = F.aggregate(marked, F.array().cast(SPANS), appended)

    def with_text_before(span: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(apart, i - 1)["end"]).otherwise(0)
        return F.concat(F.substring(text, start + 1, span["start"] - start), span["value"])

    rest = F.substring(text, end_of_last(apart) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(apart, with_text_before), ""), rest)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of findings of each kind, a digest of their positions, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    places = [of_each(kind, lambda s, kind: F.concat_ws(":", F.lit(kind), s["start"], s["end"])) for kind in [*KINDS, "term"]]
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(F.concat(*places[:-1]), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*places), ",").alias("spans"),
        F.size("term").cast("long").alias("n_term"),
    )
