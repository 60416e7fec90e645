import random

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import line_dedup
from clicklens.llm.text_blocks import text_blocks


def plain_repeats(rows):
    """Lines that are like an earlier one, by comparing all pairs."""
    lines = [(d, n, frozenset(line.lower().split())) for d, text in sorted(rows) for n, line in enumerate((text or "").split("\n"))]
    lines = [one for one in lines if one[2]]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    return {(d, n) for i, (d, n, words) in enumerate(lines) if any(alike(words, before) for _, _, before in lines[:i])}


def edited_lines(count, seed=2):
    """Random lines and copies of them with a few words changed, made up for the test."""
    draw = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(60)]
    texts, old = [], []
    for _ in range(count):
        lines = []
        for _ in range(draw.randint(1, 5)):
            words = list(draw.choice(old)) if old and draw.random() < 0.5 else draw.choices(vocabulary, k=draw.randint(1, 30))
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary).upper()
            old.append(words)
            lines.append(" ".join(words))
        texts.append("\n".join(lines))
    return texts


@pytest.mark.parametrize("meeting_lines", [1 << 17, 8])
def test_all_similar_lines_are_found(spark, monkeypatch, meeting_lines):
    monkeypatch.setattr(line_dedup, "MEETING_LINES", meeting_lines)
    rows = list(enumerate(["", None, " \t\n", "One two\n\none TWO", "a b c d e", *edited_lines(120)]))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, line) for r in found for line in r.repeated} == plain_repeats(rows)


def test_text_keeps_its_other_lines_and_columns(spark):
    rows = [(1, "a b c d\n\nnew words here", 5), (2, "x\nA B c d\ny", 6), (None, "x", 7), (4, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    kept = {r.links: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {5: "a b c d\n\nnew words here", 6: "x\ny", 7: "x", 8: None}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_a_very_long_text_stay_apart():
    count = (1 << 20) + 50
    text = "\n".join(f"a{n} b{n}" for n in range(count))
    (block,) = text_blocks(pa.record_batch([pa.array([text])], ["text"]))
    lines = line_dedup.Lines(block, np.zeros(1 << line_dedup.COUNT_BITS, dtype=np.uint16))
    assert len(lines.sizes) == count and (lines.sizes == 2).all()


def test_line_behind_others_that_only_look_alike_is_found(spark, monkeypatch):
    """Twins of a word fall on the same bit of a line's sketch, so lines that differ in twins only look alike."""
    words = [f"w{n}" for n in range(4000)]
    (block,) = text_blocks(pa.record_batch([pa.array([" ".join(words)])], ["text"]))
    twins = {}
    for word, bit in zip(words, (block.word_hashes & np.uint64(127)).tolist(), strict=True):
        twins.setdefault(bit, []).append(word)
    line = [found[0] for found in twins.values()][:40]
    others = [[found[turn] for found in twins.values()][:40] for turn in range(1, 6)]
    alike = [*line[:37], "x", "y", "z"]
    looks = [[*line[:20], *other[20:]] for other in others]
    # the words that all of these lines share have to be the rare ones
    common = " ".join({word for one in [alike, *looks, line] for word in one[20:]})
    rows = list(enumerate([*(" ".join(one) for one in [alike, *looks, line]), " ".join([common] * 50)]))
    searched = []
    places = line_dedup._meeting_places
    monkeypatch.setattr(line_dedup, "_meeting_places", lambda *given: searched.append(1) or places(*given))
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, n) for r in found for n in r.repeated} == plain_repeats(rows) == {(6, 0)}
    assert searched, "the line was not among those whose pairs are all tried"
