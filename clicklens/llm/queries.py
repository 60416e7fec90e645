"""Entry points over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import alignment, decontamination, line_dedup, packing, passages, quality, resampling, secrets, simhash, text_rules, token_files, url_reputation
from clicklens.llm import personal_data as personal_data_spans
from clicklens.llm.url_reputation import Rule
from clicklens.session import checkpoint_root

URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Score from which a text counts as good.
MIN_QUALITY = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's url with the rule or host reputation that allows or blocks it.

    The number in a page's path is the document made from it, whose label counts for the host.
    """
    pages = _table(spark, root, "pages").select("page_id", "url")
    placed = url_reputation.with_host_and_path(pages)
    document = F.regexp_extract("path", "/([0-9]{1,18})(?![0-9])", 1).try_cast("bigint").alias("doc_id")
    outcomes = placed.select("host", document).join(
        _table(spark, root, "labels").select("doc_id", F.col("quality").alias("good")), "doc_id"
    )
    return url_reputation.judge_pages(pages, outcomes, URL_RULES)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the numbers of its lines that are like an earlier one."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    none = F.array().cast("array<int>")
    return (
        documents.select("doc_id")
        .join(line_dedup.repeated_lines(documents), "doc_id", "left")
        .select("doc_id", F.coalesce("repeated", none).alias("repeated_lines"))
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and how well it fits."""
    return decontamination.benchmark_copies(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as token windows of up to 4096, one row per piece; the folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"), end_id=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in an earlier document too, with both documents."""
    return passages.repeated_passages(_table(spark, root, "documents"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a text is good, for every document."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, root, "labels").where(~is_held_out()))
    scored = quality.with_score(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    )


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda one: one["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the known kinds, and all spans."""
    found = personal_data_spans.find_personal_data(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        *[_count("known", kind) for kind in personal_data_spans.PATTERNS],
        F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat("known", "learned"))).alias("spans"),
    )


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of the rules' findings, and all spans."""
    documents = _table(spark, root, "documents")
    found = secrets.find_secrets(documents, secrets.train(documents))
    kinds = F.array(*[F.lit(kind) for kind in [*secrets.RULES, secrets.LEARNED]])
    key = lambda one: F.struct(one["start"].alias("start"), F.array_position(kinds, one["kind"]).alias("order"), one["end"].alias("end"), one["kind"].alias("kind"))
    ordered = lambda spans: F.array_sort(F.transform(spans, key))
    return found.select(
        "doc_id",
        *[_count("rules", kind) for kind in secrets.RULES],
        F.sha2(_span_list(ordered(F.col("rules"))), 256).alias("base_sha256"),
        _span_list(ordered(F.concat("rules", "learned"))).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict for every document, outliers of its language and source included."""
    judged = text_rules.judge_texts(_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def token_file_contents(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files and say what the files hold of each document."""
    folder = f"{checkpoint_root(spark)}/tokens-{uuid4().hex}"
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer, end_id=0)
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def aligned_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_tokens(_table(spark, root, "documents"), *files)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they are like the benchmark's texts."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"), percent=25, seed=7)
