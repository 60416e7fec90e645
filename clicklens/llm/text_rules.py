"""Rule-based text filter with robust multivariate outliers per language and source.

Fixed rules reject very short and very repetitive texts.  The rest is compared with
its own language and source: minimum-covariance-determinant estimates describe the
tight majority of each group, and texts far from it are rejected.  All of it is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WINDOW = 8
MIN_TEXT_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Share of a group that its estimates rest on, and rounds of fitting and choosing it.
CORE_SHARE = 0.75
ROUNDS = 3
#: The covariance of a group's core understates that of the group by about this factor.
CORE_SCALE = 2.0
#: Texts' worth of the common spread that is mixed into each group's own.
COMMON_TEXTS = 30
#: Squared Mahalanobis distance from which a text is an outlier.
MAX_DISTANCE = 30.0
GROUP = ["lang", "source"]
VALUES = ["word_length", "symbol_share", "word_variety"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the rules' counts to ``docs`` and drop its ``text``; a null text has no words.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier one), ``n_repeat_words`` (words in windows of eight that
    stand in the text more than once) and ``n_distinct`` (different words).
    """
    trimmed = F.trim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    split = docs.withColumns(
        {
            "words": F.when(trimmed != "", F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")).otherwise(F.array().cast("array<string>")),
            "full_lines": F.filter(F.split("text", "\n", -1), lambda line: F.trim(line, F.lit(WHITE)) != ""),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("bigint"),
        }
    ).drop("text")
    counted = split.select(
        *[name for name in split.columns if name not in ("words", "full_lines")],
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.coalesce(F.size("full_lines") - F.size(F.array_distinct("full_lines")), F.lit(0)).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    places = F.when(F.size("hashes") >= WINDOW, F.sequence(F.lit(0), F.size("hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = counted.select(
        *[name for name in counted.columns if name != "hashes"],
        F.size(F.array_distinct("hashes")).cast("bigint").alias("n_distinct"),
        F.transform(places, lambda at: F.xxhash64(*[F.get("hashes", at + step) for step in range(WINDOW)])).alias("windows"),
    )
    placed = F.array_sort(F.transform("windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.withColumn("windows", F.when(repeated, placed))
    same = lambda one, at: F.coalesce(one.value == F.get("windows", at).value, F.lit(False))
    copies = F.filter("windows", lambda one, at: same(one, at - 1) | same(one, at + 1))
    starts = F.array_sort(F.transform(copies, lambda one: one["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda state, at: F.struct(
            (state.total + at + WINDOW - F.greatest(state.end, at)).alias("total"), (at + WINDOW).alias("end")
        ),
        lambda state: state.total,
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("windows")


def _with_values(rows: DataFrame) -> DataFrame:
    """Transformed statistics; one count on either side keeps them finite and calm for short texts."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return rows.withColumns(
        {
            "word_length": F.log((chars + 50) / (words + 10)),
            "symbol_share": F.log((F.col("n_symbols") + 1) / (chars + 50)),
            "word_variety": F.log((F.col("n_distinct") + 10) / (words + 10)) / F.log(words + 10),
        }
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Join every row to its group's, null languages and sources included."""
    groups = groups.withColumnsRenamed({name: f"of_{name}" for name in GROUP})
    lang, source = (F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in GROUP)
    return rows.join(groups, lang & source)


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of every row from its group's estimate."""
    joined = _with_group(rows, estimates)
    for i, name in enumerate(VALUES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"factor_{i}{j}") * F.col(f"z_{j}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"factor_{i}{i}"))
    total = sum((F.pow(f"z_{i}", 2) for i in range(1, len(VALUES))), F.pow("z_0", 2))
    return joined.select(*rows.columns, total.alias("distance"))


def _estimates(core: DataFrame, spread: list[float]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's ``core`` rows."""
    size = range(len(VALUES))
    found = core.groupBy(*GROUP).agg(
        F.count("*").alias("texts"),
        *[F.avg(VALUES[i]).alias(f"mean_{i}") for i in size],
        *[F.covar_pop(VALUES[i], VALUES[j]).alias(f"cov_{i}{j}") for i in size for j in range(i + 1)],
    )
    for i in size:
        for j in range(i + 1):
            own = F.col(f"cov_{i}{j}") * CORE_SCALE * F.col("texts")
            value = (own + (spread[i] ** 2 * COMMON_TEXTS if i == j else 0)) / (F.col("texts") + COMMON_TEXTS)
            for k in range(j):
                value = value - F.col(f"factor_{i}{k}") * F.col(f"factor_{j}{k}")
            found = found.withColumn(f"factor_{i}{j}", F.sqrt(value) if i == j else value / F.col(f"factor_{j}{j}"))
    return found.select(*GROUP, *[f"mean_{i}" for i in size], *[f"factor_{i}{j}" for i in size for j in range(i + 1)])


def robust_distance(rows: DataFrame) -> DataFrame:
    """Add ``distance`` from the robust centre of each row's ``lang`` and ``source`` (null is a group too).

    Starts from the group's medians; each round keeps the ``CORE_SHARE`` of rows nearest to
    the estimate and fits it again to them.  Groups are summed before they are shuffled.
    """
    quartiles = rows.agg(*[F.percentile_approx(name, [0.25, 0.75], 1000) for name in VALUES]).first()
    spread = [max((pair[1] - pair[0]) / 1.35, 0.05) if pair else 1.0 for pair in quartiles]
    size = range(len(VALUES))
    estimates = rows.groupBy(*GROUP).agg(
        *[F.percentile_approx(VALUES[i], 0.5, 1000).alias(f"mean_{i}") for i in size],
        *[F.lit(spread[i] if i == j else 0.0).alias(f"factor_{i}{j}") for i in size for j in range(i + 1)],
    )
    for _ in range(ROUNDS):
        near = _distance(rows, estimates)
        limits = near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        estimates = _estimates(_with_group(near, limits).where("distance <= limit"), spread).checkpoint()
    return _distance(rows, estimates)


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    ``base_failed`` marks texts under ``MIN_TEXT_WORDS`` words or with over
    ``MAX_REPEATED_PERCENT`` percent repeated words; ``kept`` is false for them and for
    outliers.  Failed texts take no part in the estimates.  Null and empty texts fail.
    """
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < MIN_TEXT_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = _with_values(counted).withColumn("base_failed", failed).checkpoint()
    passed = robust_distance(rows.where("not base_failed"))
    judged = passed.withColumn("kept", F.col("distance") < MAX_DISTANCE).unionByName(
        rows.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    )
    return judged.drop(*VALUES, "n_distinct")
