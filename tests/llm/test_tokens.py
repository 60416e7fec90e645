"""Token files, alignment and resampling against plain code, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clicklens.llm import alignment, resampling, token_files, word_encoder

SCHEMA = "doc_id long, text string, part int, ids string"
ODD = ["", None, " ", "  a", "a  b", "a   b", "a \n b", "a\n\n\nb", "a\n ", "x's DON'T I'll", "a\x1cb", "<|endoftext|> <s>", "é, ß.İ!", "² .²", "a　 b"]
LETTERS = "ab .,'\n\t 1²é́ß<|>\x1c　 sİ"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(count, seed=3):
    draw = random.Random(seed)
    return [*ODD, *("".join(draw.choices(LETTERS, k=draw.randint(1, 30))) for _ in range(count))]


def frame(spark, texts):
    return spark.createDataFrame([(n, text, 5, "kept") for n, text in enumerate(texts)], SCHEMA)


def tokenizer(name):
    found = Tokenizer.from_file(path(name))
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize(("name", "keeps_blanks"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_words_give_the_ids_of_whole_texts(monkeypatch, name, keeps_blanks):
    monkeypatch.setattr(word_encoder, "CACHED_STEMS", 500)
    monkeypatch.setattr(word_encoder, "BLOCK_BYTES", 2000)
    texts = odd_texts(3000)
    with open(path(name), encoding="utf-8") as file:
        encoder = word_encoder.json_encoder(file.read(), keeps_blanks)
    got = [ids[a:b].tolist() for _, ids, ends in encoder.blocks(pa.array(texts)) for a, b in zip(ends, ends[1:], strict=False)]
    assert got == [one.ids for one in tokenizer(name).encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_a_bounded_number_of_words_are_strings_at_a_time(monkeypatch):
    monkeypatch.setattr(word_encoder, "WORDS_AT_ONCE", 100)
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = word_encoder.json_encoder(file.read(), True, 1000)
    sizes, cut_words = [], encoder.cut_words
    monkeypatch.setattr(encoder, "cut_words", lambda words: sizes.append(len(words)) or cut_words(words))
    text = " ".join(f"word{n}, next" for n in range(950))
    [(_, ids, _)] = encoder.blocks(pa.array([text]))
    assert ids.tolist() == tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 951 and max(sizes) == 100


def test_token_files_give_back_every_document(spark, tmp_path):
    texts = odd_texts(50)
    docs = frame(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 7")).repartition(5)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, path("byte_bpe_50k.json"), end_id=0, fields=["part", "ids"])
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encode = tokenizer("byte_bpe_50k.json").encode
    expected = [(n, [*encode(texts[n] or "", add_special_tokens=False).ids, 0]) for n in sorted([*range(len(texts)), 7])]
    assert [(row.doc_id, row.ids) for row in rows] == expected
    assert [row.start for row in rows] == np.cumsum([0, *(len(ids) for _, ids in expected)])[:-1].tolist()
    assert {tuple(row.fields) for row in rows} == {(5, "kept")}
    sums = {row.start: row.ids_crc32 for row in token_files.with_checksums(token_files.read_token_files(spark, folder)).collect()}
    assert sums == {row.start: zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in rows}


def test_token_files_of_no_documents(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(frame(spark, ["a"]).limit(0), folder, path("byte_bpe_50k.json"), end_id=0)
    assert token_files.with_checksums(token_files.read_token_files(spark, folder)).count() == 0


def plain_alignment(texts):
    """Expected rows of :func:`alignment.align_tokens`, by walking along both token lists."""
    first, second = tokenizer("byte_bpe_50k.json"), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as one, open(path("piece_bpe_32k.model"), "rb") as other:
        tokens = [side.tokens.to_pylist() for side in (alignment.byte_level_side(one.read()), alignment.piece_side(other.read()))]
    walked, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode() if text else b""
        if any(b"".join(side[one] for one in ids) != whole for side, ids in zip(tokens, (a, b), strict=True)):
            a, b = [], []
        ends = [np.cumsum([len(side[one]) for one in ids]).tolist() for side, ids in zip(tokens, (a, b), strict=True)]
        links, groups, at, begins = [], [], [0, 0], [0, 0]
        while at[0] < len(a):
            links.append((a[at[0]], b[at[1]]))
            here = [ends[0][at[0]], ends[1][at[1]]]
            at = [at[0] + (here[0] <= here[1]), at[1] + (here[1] <= here[0])]
            if here[0] == here[1]:
                groups.append("|".join(",".join(map(str, ids[begin:end])) for ids, begin, end in zip((a, b), begins, at, strict=True)))
                begins = at
        counts.update(links)
        walked.append((a, b, groups, links))
    best = Counter()
    for (_, b), times in counts.items():
        best[b] = max(best[b], times)
    return [
        (n, len(a), len(b), len(groups), len(links), sum(counts[one] == best[one[1]] for one in links), sum(counts[one] for one in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n, (a, b, groups, links) in enumerate(walked)
    ]


@pytest.mark.parametrize("sent_pairs", [1 << 22, 300])
def test_alignment_matches_a_walk_along_both_sides(spark, monkeypatch, sent_pairs):
    monkeypatch.setattr(alignment, "SENT_PAIRS", sent_pairs)
    texts = [*odd_texts(400), "a▁b stands for a blank", "Überraschung naïveté 东西 42nd unbelievable, tokenisation!\nNew line"]
    found = alignment.align_tokens(frame(spark, texts), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    assert sorted(map(tuple, found.collect())) == plain_alignment(texts)


def test_alignment_of_no_documents(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert alignment.align_tokens(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0


def plain_features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(one.encode()) % 10000 for one in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_sample(texts, target, percent, seed):
    features = [plain_features(text) for text in texts]
    have, want = (Counter(bucket for _, found in side for bucket in found) for side in (features, map(plain_features, target)))
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (have.total() + 10000) / ((have[b] + 1) * (want.total() + 10000))))
    rows = []
    for n, (_, found) in enumerate(features):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{n}".encode()).hexdigest()[:8], 16)
        rows.append((n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((row for row, (words, _) in zip(rows, features, strict=True) if words >= 20), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: place for place, row in enumerate(able[: percent * len(able) // 100], 1)}
    return [(*row, rank.get(row[0])) for row in rows]


def test_long_texts_are_cut_into_parts(monkeypatch):
    monkeypatch.setattr(resampling, "PART_BYTES", 10)
    text = "Many words, ünd  a_few more in one text " * 3
    words, buckets = zip(*resampling._features(text.encode()), strict=True)
    assert (sum(words), sorted(np.concatenate(buckets))) == (len(text.replace("_", " ").split()), sorted(plain_features(text)[1]))


def test_resampling_matches_a_full_sort(spark):
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("Word", "é", "x-", "9") for b in range(30)]
    texts = [*ODD, *(" ".join(draw.choices(words, k=draw.choice([5, 19, 20, 60]))) for _ in range(500))]
    target = [None, " ".join(words[:30]), "word1 word2"]
    found = resampling.resample(frame(spark, texts), spark.createDataFrame([(one,) for one in target], "text string"), 25, seed=7)
    assert sorted(map(tuple, found.collect())) == plain_sample(texts, target, 25, 7)


def test_resampling_of_odd_rows(spark):
    text = " ".join(f"w{n}" for n in range(30))
    rows = [(1, text)] * 6 + [(None, text), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = docs.select("text")
    found = resampling.resample(docs, target, 50, seed=1).collect()
    assert sorted(row.rank for row in found if row.rank) == [1, 2, 3] and len(found) == 8
    assert {row.doc_id for row in found if row.rank} == {1}
    assert resampling.resample(docs.limit(0), target, 50, seed=1).count() == 0


def test_selected_key_is_the_one_at_its_place(spark):
    draw = random.Random(2)
    keys = [(draw.randint(0, 40), n) for n in range(3000)]
    rows = spark.createDataFrame(keys, "score long, doc_id long")
    ordered = sorted((-score, n) for score, n in keys)
    for place in (1, 1500, 3000):
        assert resampling.select_key(rows, place) == ordered[place - 1]
