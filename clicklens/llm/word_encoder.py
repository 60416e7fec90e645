"""Token ids of texts by a public tokenizer, with each word encoded once.

Tokenizers cut a text into short stretches and never join characters of two of them.
So the ids of a text are those of its words, one after another.  Arrow cuts a block of texts into words and finds
the distinct ones; a worker remembers the ids of those it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ID_BYTES = 4
#: Stems of words in each of the two generations whose ids a worker process remembers.
CACHED_STEMS = 300_000
#: New stems that go to the tokenizer together, whose answer takes far more memory than the ids.
ENCODED_AT_ONCE = 5_000
#: Bytes of text whose different words are found together.
BLOCK_BYTES = 1 << 23
#: Words that are Python strings at a time, which take far more memory than their text.
WORDS_AT_ONCE = 1 << 15

MARKS = ".,;:!?#$%&*()"
#: A letter and a mark or white space after it are never joined; İ is lower-cased to a letter with an accent.
STEM_ENDS = regex.compile(rf"(?V1)(?<=[\p{{L}}--İ])(?=[\s{regex.escape(MARKS)}])")
SPACE = r"[\s\x0b\x{85}\p{Z}]"
#: White space of which no blank or line feed can be cut off: it begins before one and goes on after it.
LONG_SPACE = rf"{SPACE}[ \n](?:{SPACE}|\z)"

#: What a line feed before or after it joins nothing of.
ONE_WORD = regex.compile(r" ?[^\s\p{Z}\p{C}]+")


def split_at_blanks(texts: pa.LargeStringArray) -> pa.LargeListArray:
    """The words of each text; all but the first follow a blank, unless they begin with a line feed."""
    return pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")


class WordEncoder:
    """Encodes texts word by word with ``encode``, which gives the ids of each string of a list as unsigned 32-bit integers.

    ``keeps_blanks`` says whether the tokenizer puts the blank before a word into the
    word's first token or drops white space.  Texts that match ``long_space`` are not cut at blanks.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keeps_blanks: bool, cached_stems: int, long_space: str = LONG_SPACE):
        self.encode_strings = encode
        self.keeps_blanks = keeps_blanks
        self.long_space = long_space
        self.cached_stems = cached_stems
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _look_up(self, stems: list[str]) -> list[bytes]:
        """Ids of each stem, new ones by the tokenizer."""
        if len(self.known) > self.cached_stems:
            self.known, self.older = {"": b""}, self.known
        known, older = self.known, self.older
        found = list(map(known.get, stems))
        missing = [at for at, ids in enumerate(found) if ids is None]
        new = []
        for stem in {stems[at] for at in missing}:
            if stem in older:
                known[stem] = older[stem]
            else:
                new.append(stem)
        for at in range(0, len(new), ENCODED_AT_ONCE):
            part = new[at : at + ENCODED_AT_ONCE]
            known.update(zip(part, self.encode_strings(part), strict=True))
        for at in missing:
            found[at] = known[stems[at]]
        return found

    def cut_words(self, words: list[str]) -> tuple[list[str], list[str], list[str]]:
        """Of each word the line feed before it, the word and the marks after its last letter, the first and last often empty."""
        heads = [word.rstrip(MARKS) for word in words]
        breaks, tails = [""] * len(words), [""] * len(words)
        for at, (head, word) in enumerate(zip(heads, words, strict=True)):
            if len(head) < len(word):
                if head[-1:].isalpha() and head[-1] != "İ":
                    tails[at] = word[len(head) :]
                else:
                    heads[at] = word
        if self.keeps_blanks:
            lines = [at for at, head in enumerate(heads) if head[:1] == "\n"]
            starts = [heads[at][1:] for at in lines]
            heads = [" " + head for head in heads]
            for at, start in zip(lines, starts, strict=True):
                breaks[at], heads[at] = "\n", start
        return breaks, heads, tails

    def word_stems(self, words: list[str]) -> list[str]:
        """The three parts of each word in one list."""
        return list(chain.from_iterable(zip(*self.cut_words(words), strict=True)))

    def encode_words(self, words: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of all words, and how many each has."""
        breaks, heads, tails = self.cut_words(words)
        ids = self._look_up(heads)
        more = [at for at, (line, tail) in enumerate(zip(breaks, tails, strict=True)) if line or tail]
        before, after = self._look_up([breaks[at] for at in more]), self._look_up([tails[at] for at in more])
        for at, line, tail in zip(more, before, after, strict=True):
            ids[at] = line + ids[at] + tail
        return b"".join(ids), np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES

    def encode_stems(self, stems: list[str], words: int) -> tuple[bytes, np.ndarray]:
        """The same from the :meth:`word_stems` of so many words, which encoders that treat blanks alike can share."""
        ids = self._look_up(stems)
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES
        return b"".join(ids), counts.reshape(words, -1).sum(axis=1)

    def encode_starts(self, starts: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of stretches that begin a text, and how many each has."""
        cut = [STEM_ENDS.split(start) for start in starts]
        ids = self._look_up(list(chain.from_iterable(cut)))
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // ID_BYTES)
        return b"".join(ids), np.diff(ends[np.cumsum(list(map(len, cut))) - 1], prepend=0)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, which holds no nulls, and the place where each text's ids begin and the last end."""
        if self.keeps_blanks:
            whole = pc.match_substring_regex(texts, self.long_space)
            words = split_at_blanks(pc.if_else(whole, "", texts))
        else:
            words = pc.ascii_split_whitespace(texts)
        first = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        place = coded.indices
        different = coded.dictionary
        parts = [self.encode_words(different.slice(at, WORDS_AT_ONCE).to_numpy(zero_copy_only=False).tolist()) for at in range(0, len(different), WORDS_AT_ONCE)]
        ids = b"".join(part for part, _ in parts)
        counts = np.concatenate([np.zeros(0, np.int64), *[lengths for _, lengths in parts]])
        if self.keeps_blanks:
            # the first word has no blank before it; long texts that can't be cut at blanks are one start
            starts = pc.if_else(whole, texts, coded.dictionary.take(place.take(pa.array(first[:-1]))))
            more, lengths = self.encode_starts(starts.to_pylist())
            place = place.to_numpy().copy()
            place[first[:-1]] = len(counts) + np.arange(len(texts))
            ids, counts = ids + more, np.concatenate([counts, lengths])
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]))
        found = pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(ids, dtype="<u4"))).take(pa.array(place))
        return found.values.to_numpy(), found.offsets.to_numpy()[first]

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row, ids and places of a bounded number of ``texts`` at a time; a null text is empty."""
        for row, part in text_parts(texts, BLOCK_BYTES):
            yield row, *self.encode(part)


def text_parts(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """``texts`` in parts of up to ``max_bytes``, or of one longer text, with the row where each begins; nulls are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield row, pa.concat_arrays([texts.slice(row, end - row)])
        row = end


def packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def encode_as_lines(tokenizer: Tokenizer, strings: list[str]) -> list[bytes]:
    """Ids of each string, from one text with a string a line where line feeds join nothing, which is faster than many texts."""
    encode = lambda texts: [one.ids for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lines = [string for string in strings if ONE_WORD.fullmatch(string)]
    text, line_feed = encode(["".join(f"{line}\n" for line in lines), "\n"])
    ids = np.array(text, "<u4")
    ends = np.flatnonzero(ids == line_feed[0]) if len(line_feed) == 1 else []
    if len(ends) != len(lines):
        return list(map(packed, encode(strings)))
    data, places = ids.tobytes(), (np.asarray(ends, np.int64) * ID_BYTES).tolist()
    found = {line: data[begin:end] for line, begin, end in zip(lines, [0, *[end + ID_BYTES for end in places]], places, strict=False)}
    rest = [string for string in strings if string not in found]
    found.update(zip(rest, map(packed, encode(rest)), strict=True))
    return [found[string] for string in strings]


@lru_cache(maxsize=2)
def json_encoder(model: str, keeps_blanks: bool, cached_stems: int = CACHED_STEMS) -> WordEncoder:
    """The worker process's encoder for a tokenizer in JSON, which keeps its words from task to task.

    Special tokens inside texts are plain text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    if keeps_blanks:
        return WordEncoder(partial(encode_as_lines, tokenizer), keeps_blanks, cached_stems)
    encode = lambda texts: [packed(one.ids) for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return WordEncoder(encode, keeps_blanks, cached_stems)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes, cached_stems: int = CACHED_STEMS) -> WordEncoder:
    """The worker process's encoder for a SentencePiece model, for texts that begin with the blank that the model would add.

    The model's pieces must join neither two words nor a letter and a mark after it.
    """
    pieces = SentencePieceProcessor(model_proto=model)
    joined = regex.compile(rf"[^▁]▁|\p{{L}}[{regex.escape(MARKS)}]")
    if crossing := [piece for piece in map(pieces.id_to_piece, range(pieces.get_piece_size())) if joined.search(piece)]:
        raise ValueError(f"pieces go beyond words: {crossing[:5]}")
    # nothing joins a line feed, so what comes after one is encoded as inside a text
    encode = lambda texts: [packed(ids[2:]) for ids in pieces.encode(["\n" + text for text in texts], num_threads=1)]
    return WordEncoder(encode, True, cached_stems, "  ")
