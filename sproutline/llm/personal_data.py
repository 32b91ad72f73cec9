"""Personal data: pattern spans, and terms that give a protected person away.

Removing an e-mail address does not protect its owner if a name that stands
beside it everywhere stays. How much a term tells about an entity is estimated
from the corpus: their pointwise mutual information, as a share of the entity's
own information content. Terms above a threshold are sanitised like the entity.

Everything here is built from DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import broadcast_if_small, materialise

# Patterns find the leftmost matches and never look at a run of characters twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
WORD_BREAK = r"[^\p{L}]+"

CONTEXT = 80  # code points on either side of an entity in which terms are related to it
LEAST_CONTEXTS = 3  # different surroundings in which term and entity must meet
DISCLOSURE = 0.8  # share of the entity's information that a term may give away
BROADCAST_ROWS = 50_000


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Luhn's check of a string of digits: every second one from the right counts double."""
    back = F.reverse(number)
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda sum_, i: sum_ + F.when(
        i % 2 == 1, F.substr(back, i, F.lit(1)).cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substr(back, i, F.lit(1)).cast("int") + 1)))
    return total % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda value: F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(False),
    "phone": lambda value: F.length(digits(value)).between(8, 15),
}


SPANS = "array<struct<start:int,end:int,value:string>>"


def placed(pairs: Column) -> Column:
    """``at, found``: length of all ``pairs`` of gap and value, and the values with their places in it."""
    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(
            F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.expr("array()").cast(SPANS).alias("found")), step)


def matches(text: Column, pattern: Column) -> Column:
    """``array<struct<start, end, value>>`` of a pattern's matches, in code points.

    The text between matches gives their positions. Each step of a running sum
    copies what it has so far, so matches are placed in blocks first, and then
    the blocks: a text may have a hundred thousand matches.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def in_blocks(pairs: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        starts = F.sequence(F.lit(1), F.size(pairs), size)
        return F.aggregate(
            F.transform(starts, lambda start: placed(F.slice(pairs, start, size))),
            F.struct(F.lit(0).alias("at"), F.expr("array()").cast(f"array<{SPANS}>").alias("found")),
            lambda done, block: F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["found"], F.array(
                F.transform(block["found"], lambda m: F.struct((m["start"] + done["at"]).alias("start"), (m["end"] + done["at"]).alias("end"),
                                                               m["value"].alias("value"))))).alias("found")),
            lambda done: F.flatten(done["found"]))

    # The array around the pairs has them computed once, not for every block.
    spans = F.element_at(F.transform(F.array(pairs), in_blocks), 1)
    return F.when(F.size(found) > 0, spans).otherwise(F.expr("array()").cast(SPANS))


def checked_spans(text: Column, kind: str) -> Column:
    """Matches of one kind that pass its check, with their surroundings."""
    def described(match: Column) -> Column:
        start, end = match["start"], match["end"]
        before = F.substr(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), match["value"].alias("value"),
                        F.concat_ws(" ", before, F.substr(text, end + 1, F.lit(CONTEXT))).alias("context"))

    return F.transform(F.filter(matches(text, F.lit(PATTERNS[kind])), lambda m: CHECKS[kind](m["value"])), described)


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: the pattern matches of every whole text by kind, then start."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text_key().alias("text_key"), F.concat(*(checked_spans(text, k) for k in PATTERNS)).alias("spans"))


def text_key() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def words(text: Column) -> Column:
    """The distinct words of a text, in lower case; names can be as short as any."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), WORD_BREAK)), "")


def discloses(total: Column, n_term: Column, disclosure: float) -> Column:
    """Whether term and entity share enough of the entity's information content."""
    shared = F.log(F.col("n_both") * total / (F.col("n_entity") * n_term))
    return shared >= disclosure * F.log(total / F.col("n_entity"))


def disclosing_terms(docs: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``text_key, terms``: for every text that has any, the terms that disclose a protected entity.

    Counts are of different texts, so that copies of a page do not tie its words
    to the address on it, and a pair must meet in ``LEAST_CONTEXTS`` surroundings.
    """
    near = (found.select("text_key", F.explode("spans").alias("span"))
            .select("text_key", F.lower("span.value").alias("entity"), F.xxhash64("span.context").alias("context"),
                    F.explode(words(F.col("span.context"))).alias("term")))
    entities = near.groupBy("entity").agg(F.count_distinct("text_key").alias("n_entity"), F.count_distinct("context").alias("contexts"))
    pairs = (near.groupBy("entity", "term").agg(F.count_distinct("text_key").alias("n_both"), F.count_distinct("context").alias("contexts"))
             .where(F.col("contexts") >= LEAST_CONTEXTS)
             .join(entities.where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts"), "entity"))
    total = F.lit(float(max(2, found.select("text_key").distinct().count())))
    texts = docs.groupBy(text_key().alias("text_key")).agg(F.any_value("text").alias("text"))
    counts = texts.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    telling = pairs.join(counts, "term").where(discloses(total, F.col("n_term"), disclosure)).select("term").distinct()
    telling = materialise(telling, "disclosing")
    return (docs.select(text_key().alias("text_key"), F.explode(words(F.col("text"))).alias("term"))
            .join(broadcast_if_small(telling, BROADCAST_ROWS), "term", "left_semi")
            .groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``doc_id, base, terms``: pattern spans and spans of disclosing terms, each
    ``array<struct<kind, start, end, ...>>`` in code points with exclusive ends.

    A null text is an empty one; a null ``doc_id`` is passed on; repeated rows
    are reported each but count once in the corpus statistics.
    """
    found = materialise(pattern_spans(docs), "personal-spans")
    terms = materialise(disclosing_terms(docs, found, disclosure), "disclosing-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    located = (docs.select(text_key().alias("text_key"), "text").join(broadcast_if_small(terms, BROADCAST_ROWS), "text_key")
               .select("text_key", F.transform(matches(F.col("text"), pattern), lambda m: F.struct(
                   F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("terms"))
               .dropDuplicates(["text_key"]))
    return found.join(located, "text_key", "left").select(
        "doc_id", F.col("spans").alias("base"),
        F.coalesce("terms", F.expr("array()").cast("array<struct<kind:string,start:int,end:int>>")).alias("terms"))


def written(spans: Column) -> Column:
    """``kind:start:end``, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with protected data generalised to its kind (``[email]``) and terms removed.

    Of overlapping spans the one that starts first is replaced.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.aggregate(ordered, start, lambda done, s: F.when(s["start"] < done["at"], done).otherwise(F.struct(
        s["end"].alias("at"), F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]),
                                       F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("text"))),
        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1, F.length(text))))


def span_report(docs: DataFrame) -> DataFrame:
    """Counts by kind, ``base_sha256`` over the pattern spans, and ``spans`` with the terms too."""
    found = find_personal_data(docs)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = written(F.col("base"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        F.concat_ws(",", F.when(base != "", base), F.when(F.size("terms") > 0, written(F.col("terms")))).alias("spans"))
