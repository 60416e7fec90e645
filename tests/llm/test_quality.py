"""The quality classifier on texts made up for the test."""

from pyspark.sql import functions as F

from clicklens.llm import quality


def test_junk_scores_lower_than_prose_and_columns_stay(spark):
    good = [f"The {a} river runs past the {b} town, and people walk there in the evening." for a in ("old", "wide", "slow", "cold") for b in ("small", "red", "far", "new", "dry")]
    bad = [f"$$$ {a}{a}{a} ### WIN {b} !!! %%% {a} {a} {a} {a}" for a in ("x", "QQ", "77", "zz") for b in ("NOW", "BIG", "1", "FREE", "GO")]
    rows = [(n, text, "kept") for n, text in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = docs.where("doc_id < 40 and doc_id % 4 != 0").select("doc_id", (F.col("doc_id") < 20).cast("int").alias("quality"))
    found = {row.doc_id: row for row in quality.with_score(docs, quality.train(docs, labels), "good").collect()}
    assert {row.score for row in found.values()} == {"kept"} and len(found) == 42
    assert all(0 <= row.good <= 1 for row in found.values())
    held_out = range(0, 40, 4)
    assert min(found[n].good for n in held_out if n < 20) > max(found[n].good for n in held_out if n >= 20)
