"""Personal data by exact patterns and bootstrapped contextual extraction.

Known entities (e-mail and IP addresses, card and phone numbers) are the seeds.
A lexical pattern is the word before a string, such as ``tel``, with the form of the
string: a number or an address.  Patterns and the strings they hold form a graph: a
pattern is as good as the trusted share of its strings, a string as good as its best
pattern, and a few rounds carry that on.  Words that mostly stand before something
else, such as ``the``, are no patterns.  Strings of high-confidence patterns are
reported too.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.  The patterns match
#: what their plain forms in the comments match, but never retry inside a run of characters.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ of 12 digits or more
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?+[0-9]){11,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match has; texts without it are not searched.
MARKS = {"email": "@", "phone": "+"}
LEARNED = "context"
#: Strings that may be personal data, by form.
CANDIDATES = {
    # six digits or more, with at most a blank, letter or mark, or a bracket and a blank, between two
    "number": r"(?:\G|(?<![0-9]))[A-Z+(]{0,3}+[0-9](?:(?:\x20?\(|\)\x20?|[A-Za-z\x20._/:-])?+[0-9]){5,}+",
    # ann@intranet, ann (at) example.org
    "address": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?+[(\[]at[)\]]\x20?+)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
}
ADDRESS_MARK = r"@|[(\[]at[)\]]"
#: What lies between words.
BETWEEN_WORDS = r"[\s\p{Punct}]+"

ROUNDS = 3
#: A pattern's confidence from which its strings are reported, and the trusted different strings it needs.
MIN_CONFIDENCE = 0.8
MIN_TRUSTED = 3
#: Share of a word's places, in all texts, at which a string of the pattern must follow.
MIN_SHARE = 0.2

SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"
#: A span with the word before it and what it holds.
FOUND = "struct<start:int,kind_order:int,end:int,kind:string,form:string,word:string,value:string>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end``, ``value`` and the lower-case ``word`` before each match, in order.

    The lengths of the matches and of what lies between them give the places.  They are
    added up in blocks of about the square root of their number, so that a text with very
    many matches takes little more time for each.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1), values), lambda pair: pair["1"].isNotNull())
    item = "struct<start:int,end:int,value:string,word:string>"
    none = F.array().cast(f"array<{item}>")

    def add(state: Column, pair: Column) -> Column:
        start = state["length"] + F.length(pair["0"])
        end = start + F.length(pair["1"])
        words = F.filter(F.split(F.lower(pair["0"]), BETWEEN_WORDS), lambda word: word != "")
        one = F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("value"), F.try_element_at(words, F.lit(-1)).alias("word"))
        return F.struct(end.alias("length"), F.concat(state["found"], F.array(one)).alias("found"))

    def blocks(pairs: Column) -> Column:
        many = F.ceil(F.sqrt(F.size(pairs))).cast("int")
        start = F.struct(F.lit(0).alias("length"), none.alias("found"))
        return F.transform(F.sequence(F.lit(1), F.size(pairs), many), lambda at: F.aggregate(F.slice(pairs, at, many), start, add))

    def shifted(block: Column, by: Column) -> Column:
        return F.transform(
            block["found"],
            lambda one: F.struct((one["start"] + by).alias("start"), (one["end"] + by).alias("end"), one["value"].alias("value"), one["word"].alias("word")),
        )

    def placed(blocks: Column) -> Column:
        before = lambda at: F.aggregate(F.slice(blocks, F.lit(1), at), F.lit(0), lambda total, block: total + block["length"])
        return F.flatten(F.transform(blocks, lambda block, at: _let(before(at), lambda by: shifted(block, by))))

    return F.when(F.regexp_like(text, F.lit(pattern)), _let(_let(pairs, blocks), placed)).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second digit counts double."""
    places = F.sequence(F.lit(1), F.length(digits))
    single = lambda at: F.substr(F.reverse(digits), at, F.lit(1)).cast("int")
    value = lambda at: F.when(at % 2 == 1, single(at)).otherwise(single(at) * 2 - F.when(single(at) > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda total, at: total + value(at)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _as_found(matches: Column, kind: str, order: int, form: str) -> Column:
    return F.transform(
        matches,
        lambda one: F.struct(
            one["start"].alias("start"), F.lit(order).alias("kind_order"), one["end"].alias("end"), F.lit(kind).alias("kind"),
            F.lit(form).alias("form"), one["word"].alias("word"), one["value"].alias("value"),
        ),
    )


def _known(text: Column, kind: str) -> Column:
    """Valid matches of one kind."""
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda one: _valid(kind, one["value"]))
    found = _as_found(valid, kind, list(PATTERNS).index(kind), "address" if kind == "email" else "number")
    return F.when(F.contains(text, F.lit(MARKS.get(kind, ""))), found).otherwise(F.array().cast(f"array<{FOUND}>"))


def _candidates(text: Column, form: str) -> Column:
    found = _as_found(_matches(text, CANDIDATES[form]), LEARNED, len(PATTERNS), form)
    if form == "number":
        return found
    return F.when(F.regexp_like(text, F.lit(ADDRESS_MARK)), found).otherwise(F.array().cast(f"array<{FOUND}>"))


def _without_touching(spans: DataFrame) -> DataFrame:
    """Known spans, and the candidates that touch none of them, from one row per span.

    Spans are sorted within their text: those before a span have their greatest end, those
    after it their least start, carried along.
    """
    known = F.col("kind") != LEARNED
    forward = Window.partitionBy("row").orderBy("start", "kind_order").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind_order")).rowsBetween(Window.unboundedPreceding, 0)
    placed = spans.withColumn("reached", F.max(F.when(known, F.col("end"))).over(forward)).withColumn(
        "next", F.min(F.when(known, F.col("start"))).over(backward)
    )
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))
    return placed.where(known | apart).drop("reached", "next")


def _confident_patterns(strings: DataFrame, texts: DataFrame) -> DataFrame:
    """``form`` and ``word`` of the patterns that hold personal data.

    ``strings`` has ``form``, ``word``, ``value`` and ``known`` (0 or 1); the words of
    ``texts`` say how often each word stands before something else.
    """
    # a phone number is one string with and without its country code
    plain = F.regexp_replace(F.lower("value"), "[^a-z0-9]", "")
    value = F.when(F.col("form") == "number", F.right(plain, F.lit(9))).otherwise(plain)
    edges = (
        strings.where("word is not null").groupBy("form", "word", value.alias("value"))
        .agg(F.max("known").alias("known"), F.count("*").alias("places")).checkpoint()
    )
    held = edges.groupBy("form", "word").agg(F.sum("places").alias("places"), F.count("*").alias("values")).where(F.col("values") >= MIN_TRUSTED)
    words = texts.select(F.explode(F.split(F.lower("text"), BETWEEN_WORDS)).alias("word"))
    everywhere = words.groupBy("word").agg(F.count("*").alias("all_places"))
    leading = held.join(everywhere, "word").where(F.col("places") >= MIN_SHARE * F.col("all_places")).select("form", "word")
    edges = edges.join(leading, ["form", "word"]).select("form", "word", "value", "known").checkpoint()
    scored = edges.withColumn("trust", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        patterns = (
            scored.groupBy("form", "word").agg(F.sum("trust").alias("trusted"), (F.sum("trust") / (F.count("*") + 1)).alias("confidence"))
            .where(F.col("trusted") >= MIN_TRUSTED)
        )
        best = edges.join(patterns, ["form", "word"]).groupBy("form", "value").agg(F.max("confidence").alias("best"))
        trust = F.greatest(F.col("known"), F.coalesce("best", F.lit(0.0)))
        scored = edges.join(best, ["form", "value"], "left").select("form", "word", "value", "known", trust.alias("trust"))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("form", "word")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``known`` and ``learned``, sorted arrays of spans.

    A span has ``start``, ``end`` (characters, end exclusive) and ``kind``.  ``learned`` holds
    the strings found by context, of kind ``LEARNED``; they never touch a known span.  A null
    or empty text has no spans; repeated rows each have theirs.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.concat(*[_known(text, kind) for kind in PATTERNS], *[_candidates(text, form) for form in CANDIDATES])
    found = docs.select("doc_id", every.alias("spans")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    strings = _without_touching(found.select("row", F.explode("spans").alias("one")).select("row", "one.*"))
    strings = strings.withColumn("known", (F.col("kind") != LEARNED).cast("int"))
    span = lambda one: F.struct(*[one[name].alias(name) for name in ("start", "kind_order", "end", "kind")])
    learned = (
        strings.where("known = 0")
        .join(_confident_patterns(strings, docs), ["form", "word"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind_order", "end", "kind"))).alias("learned"))
    )
    known = F.array_sort(F.transform(F.filter("spans", lambda one: one["kind"] != LEARNED), span))
    none = F.array().cast(f"array<{SPAN}>")
    return found.join(learned, "row", "left").select("doc_id", known.alias("known"), F.coalesce("learned", none).alias("learned"))
