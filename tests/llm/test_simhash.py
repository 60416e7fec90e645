import random

import numpy as np
import pytest
import xxhash

from clicklens.llm import simhash
from clicklens.llm.components import connected_components
from clicklens.llm.gray_index import GrayIndex


def plain_fingerprint(text, size=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, codes, distance):
    label = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, a in zip(ids, codes, strict=True):
            for j, b in zip(ids, codes, strict=True):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


TEXTS = ["", None, " \n\t", "one", "One two", "Ünder the BRIDGE over\x0bwater", "a b c d e f g " * 400, "a b c " * 3, "ONE"]


def test_fingerprints_match_plain_code(spark):
    rows = list(enumerate([*TEXTS, *("x" * n + " y z" for n in range(40))]))
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in rows}


def close_codes(count, seed=3):
    """Fingerprints in chains and clusters of up to five differing bits, made up for the test."""
    draw = random.Random(seed)
    codes = [draw.getrandbits(64) for _ in range(count // 3)]
    while len(codes) < count:
        codes.append(draw.choice(codes) ^ sum(1 << b for b in set(draw.choices(range(64), k=draw.randint(1, 5)))))
    return sorted(set(codes))


def test_index_links_every_pair_within_the_distance():
    codes = close_codes(300)
    expected = plain_components(range(len(codes)), codes, 3)
    labels = GrayIndex(np.zeros(len(codes), int), np.array(codes, dtype=np.uint64)).components(3)
    assert len(set(labels)) == len(set(expected.values()))
    assert {(labels[i], expected[i]) for i in expected} == {(labels[expected[i]], expected[i]) for i in expected}


@pytest.mark.parametrize("group_rows", [100_000, 20])
def test_links_join_all_close_fingerprints(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    codes = close_codes(300, seed=5)
    frame = spark.createDataFrame([(i, c - 2**64 if c >> 63 else c) for i, c in enumerate(codes)], "id long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash._links(frame, 3)).collect()}
    assert {i: found.get(i, i) for i in range(len(codes))} == plain_components(range(len(codes)), codes, 3)


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7), (None, 3)], "node long, other long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 200)} | {(501, 500)}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (1, "a b c d", 2), (1, "a b c d", 2), (5, "other words here now", 3), (8, None, 4), (7, "", 5), (None, "q", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    assert sorted(r.fingerprint for r in simhash.drop_near_duplicates(docs).collect()) == [2, 3, 5, 6]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
