"""Removing personal data, and the words that would give it away.

Addresses and numbers are found by pattern.  Each of them is an entity to
protect.  What the corpus says about a word near an entity is measured by
pointwise mutual information: log2(N * both / (with word * with entity)), over
documents.  A word that carries more than a given part of the entity's own
information, log2(N / with entity), discloses it and is removed as well.

Everything here is a Spark SQL expression or a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.scratch import written

#: What each kind of personal data looks like.  Possessive quantifiers and the
#: looks behind keep the search linear in texts of one endless word or number;
#: they match what the plain pattern in the comment matches.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with twelve digits or more
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
TERM = r"\p{L}{3,}+"

SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def find_all(text: Column, pattern: str | Column, rank: int, offset: Column | int = 0) -> Column:
    """All matches with their code point offsets, end exclusive, as an array of ``SPAN``.

    The text splits into what lies between the matches, so the offsets are sums
    of lengths.
    """
    pattern = F.lit(pattern)
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        first = state["end"] + F.char_length(pair["gap"])
        last = first + F.char_length(pair["hit"])
        span = F.struct((first + offset).alias("start"), F.lit(rank).alias("rank"), (last + offset).alias("end"), pair["hit"].alias("value"))
        return F.struct(last.alias("end"), F.concat(state["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.aggregate(pairs, start, step, lambda state: state["found"])


def _octet(part: Column) -> Column:
    number = F.ltrim(part, F.lit("0"))
    return (F.char_length(number) < 3) | (F.char_length(number) == 3) & (number <= "255")


def _valid(kind: str) -> Callable[[Column], Column]:
    """What a match must fulfil besides its looks."""

    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return F.forall(F.split(span["value"], r"\."), _octet)
        if kind == "card":
            return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
        return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return valid


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by start and then kind."""
    signs = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.array().cast(SPAN)
    found = [
        F.when(F.contains(text, F.lit(signs[kind])), F.filter(find_all(text, pattern, rank), _valid(kind))).otherwise(none)
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def _entities(span: Column) -> Column:
    """What a span names: the address or number itself, and the mail domain or first digits that rare ones share."""
    value, digits = F.lower(span["value"]), F.regexp_replace(span["value"], "[^0-9.]", "")
    own = F.when(span["rank"] == 0, value).otherwise(digits)
    wider = F.when(span["rank"] == 0, F.regexp_extract(value, "@.*", 0)).when(span["rank"] == 1, F.regexp_extract(digits, r"^.*\.", 0)).otherwise(F.substring(digits, 1, 6))
    return F.transform(F.array(own, F.concat(wider, F.lit("*"))), lambda name: F.concat(span["rank"].cast("string"), F.lit(" "), name))


def find_disclosures(
    docs: DataFrame, threshold: float = 0.8, min_contexts: int = 3, context_chars: int = 60, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, text_hash, personal, disclosing) per document: spans of personal data and of words that disclose it.

    A word is weighed if it stands in the same texts as an entity, which has
    ``min_contexts`` different surroundings of ``context_chars`` there; copies
    of a passage count once.  Entities are also taken together by mail domain
    or first digits.  A word that discloses one is marked wherever it occurs.
    NULL texts are empty.  Repeated rows each get their row; rows that share an
    id don't mix unless their texts are equal.  Other columns are ignored.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("row", F.struct("id", F.xxhash64("text").alias("text_hash")))
    words_of = lambda text: F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))
    words, beside = words_of(F.col("text")), words_of(F.regexp_replace("text", PATTERNS["email"], " "))  # an address doesn't disclose itself
    around = F.transform(
        "personal",
        lambda span: F.struct(
            _entities(span).alias("entities"),
            F.xxhash64(
                F.col("text").substr(F.greatest(span["start"] - context_chars, F.lit(0)) + 1, F.least(span["start"], F.lit(context_chars))),
                F.col("text").substr(span["end"] + 1, F.lit(context_chars)),
            ).alias("context"),
        ),
    )
    found = docs.withColumn("personal", personal_data(F.col("text"))).select("row", "personal", around.alias("mentions"), F.when(F.size("personal") > 0, beside).alias("words"))
    found = written(found, "personal-data")
    total = float(max(found.count(), 1))

    mentions = found.select("row", "words", F.inline("mentions")).select("row", "words", "context", F.explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(F.count_distinct("row").alias("with_entity"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= min_contexts)
    near = mentions.join(entities.select("entity"), "entity", "left_semi").groupBy("entity", "row").agg(F.min("context").alias("context"), F.first("words").alias("words"))
    both = near.select("entity", "context", F.explode("words").alias("term")).groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count(F.lit(1)).alias("both"))
    places = docs.select("row", F.explode(words).alias("term"))
    terms = places.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    shared = F.log2(F.lit(total) * F.col("both") / (F.col("with_term") * F.col("with_entity")))
    # Of very many words some meet an entity by chance: the more texts there are, the more must agree.
    by_chance = F.col("contexts") * shared <= 2 * F.log2(F.lit(total))
    telling = both.where(F.col("contexts") >= min_contexts).join(entities.drop("contexts"), "entity").join(terms, "term")
    telling = written(telling.where((shared >= threshold * F.log2(F.lit(total) / F.col("with_entity"))) & (shared > 0) & ~by_chance).select("term").distinct(), "disclosing-words")
    holders = places.join(telling, "term").groupBy("row").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    added = docs.join(holders, "row").dropDuplicates(["row"]).select("row", find_all(F.col("text"), pattern, 4).alias("disclosing"))
    apart = F.filter("disclosing", lambda word: ~F.exists("personal", lambda span: (word["start"] < span["end"]) & (span["start"] < word["end"])))
    return (
        found.select("row", "personal").join(added, "row", "left")
        .select(F.col("row.id").alias(id), "row.text_hash", "personal", F.coalesce(apart, F.array().cast(SPAN)).alias("disclosing"))
    )


def sanitised(docs: DataFrame, found: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data generalised to its kind, as in ``[email]``, and disclosing words removed.

    ``found`` comes from ``find_disclosures`` over the same documents.
    """
    spans = found.select(id, "text_hash", F.array_sort(F.concat("personal", "disclosing")).alias("spans")).dropDuplicates([id, "text_hash"])
    labels = F.array(*(F.lit(f"[{kind}]") for kind in PATTERNS), F.lit(""))

    def step(state: Column, span: Column) -> Column:
        part = F.concat(F.col(text).substr(state["end"] + 1, span["start"] - state["end"]), F.get(labels, span["rank"]))
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(span["start"] >= state["end"], F.concat(state["parts"], F.array(part))).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    rebuilt = F.aggregate("spans", start, step, lambda state: F.concat(F.array_join(state["parts"], ""), F.col(text).substr(state["end"] + 1, F.char_length(text))))
    joined = docs.withColumn("text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit("")))).join(spans, [id, "text_hash"], "left")
    return joined.withColumn(text, F.when(F.size("spans") > 0, rebuilt).otherwise(F.col(text))).select(*docs.columns)
