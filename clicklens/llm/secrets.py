"""Secret scan: exact rules, and a small character network for what they miss.

Every run of key-like characters is a candidate.  A convolutional network reads it
with the characters around it.  It learns from the rules' own findings among all candidates:
the texts are cut into parts, and in each round many copies of the network learn from the
candidates of one part, each from its share, and are averaged.  To learn what secrets look like, and not only the rules' key words
and alphabets, it also sees candidates between the words around another, and secrets
with other random letters and digits in their place.  Its probability is calibrated on all
candidates of the part it has not learned from, and its threshold keeps the wanted recall there.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed: pattern, group that is measured, least length.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Parts of the names before assigned secrets; a text without any has none.
NAMES = "passw", "secret", "token", "key"
LEARNED = "learned"
#: Key-like characters, from the least length that a rule takes.
LEAST = 8
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST)
DIGIT = re.compile("[0-9]")
BEFORE, AFTER = 16, 4

#: Sorts of candidates: without a digit, with one, and found by a rule.
WORD, NUMBER, SECRET = range(3)
#: Parts of the texts: the network is calibrated on the first and learns from one of the others in each round.
PARTS = 4
#: Characters of text whose candidates one copy of the network learns from in a round.
SHARE = 8_000_000
#: Steps to which scores are rounded down when they are counted.
SCORE_STEPS = 64
MIN_RECALL = 0.98
#: Share of other candidates that the threshold leaves below it where the recall allows.
MIN_PASSED_BY = 0.999
FILTERS, WIDTH, STEPS, RATE = 12, 5, 150, 0.1
#: Least and most candidates of each sort in a step.
BATCH = 48, 960
#: What all candidates of a sort weigh together.
WEIGHT = 0.25, 0.25, 0.5
#: Positions that are scored at once, and candidates that are gathered before they are scored.
POSITIONS = 1 << 16
GATHERED = 1 << 14

_GROUPS = ["aeiou", "bcdf", "ghjklmnpqrstvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", "\"'", "=:", "_-", "+/", ".,;"]
_CLASS = np.full(256, len(_GROUPS) + 1, dtype=np.uint8)
for _number, _group in enumerate(_GROUPS):
    _CLASS[[ord(char) for char in _group]] = _number + 1
_RANDOM = _CLASS[[ord(char) for char in string.ascii_letters + string.digits]]
#: Classes of the context follow those of the candidate; 0 is the filler.
_CLASSES = 2 * (len(_GROUPS) + 1) + 1
_AS_CONTEXT = bytes(one + len(_GROUPS) + 1 if 0 < one <= len(_GROUPS) + 1 else one for one in range(256))


def _rule_matches(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Start, start of the secret itself, end and kind of the rules' findings."""
    plain = text.lower()
    for kind, (pattern, group, least) in RULES.items():
        if kind == "assign" and not any(name in plain for name in NAMES):
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield match.start(), match.start(group), match.end(), kind


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the rules' findings, leftmost and non-overlapping per kind."""
    return [(start, end, kind) for start, _, end, kind in _rule_matches(text)]


def _classes_of(text: str) -> np.ndarray:
    """Character classes of a text, with filler around it for contexts that it cuts short."""
    classes = np.zeros(BEFORE + len(text) + AFTER, dtype=np.uint8)
    classes[BEFORE : BEFORE + len(text)] = _CLASS[np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)]
    return classes


def _windows(classes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Classes of candidates of one length and their surroundings, from places in ``classes`` where these begin."""
    found = classes[starts[:, None] + np.arange(BEFORE + length + AFTER)]
    for context in (found[:, :BEFORE], found[:, BEFORE + length :]):
        context[context > 0] += len(_GROUPS) + 1
    return found


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and its surroundings."""
    low = max(0, start - BEFORE)
    return _windows(_classes_of(text[low : end + AFTER]), np.array([start - low]), end - start)[0]


@dataclass
class CharacterNetwork:
    """One convolution over character classes, the maximum over all positions, and a logistic output."""

    filters: np.ndarray = field(default_factory=lambda: np.random.default_rng(5).normal(0, 0.3, (WIDTH, _CLASSES, FILTERS)).astype(np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.random.default_rng(6).normal(0, 0.3, FILTERS + 1).astype(np.float32))
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _answers(self, classes: np.ndarray) -> np.ndarray:
        """Answers of the filters at every position of padded classes."""
        size = classes.shape[1] - WIDTH + 1
        answers = np.take(self.filters[0], classes[:, :size], axis=0)
        for step in range(1, WIDTH):
            answers += np.take(self.filters[step], classes[:, step : size + step], axis=0)
        return answers

    def _pool(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of all rows one after another, the strongest answer of every filter in each row and where it was given."""
        sizes = np.array([len(row) + WIDTH - 1 for row in rows])
        starts = np.cumsum(sizes) - sizes
        gap = np.zeros(WIDTH - 1, dtype=np.uint8)
        classes = np.concatenate([part for row in rows for part in (row, gap)] + [gap])
        answers = self._answers(classes[None])[0]
        best = np.maximum.reduceat(answers, starts)
        place, found_by = np.divmod(np.flatnonzero(answers == np.repeat(best, sizes, axis=0)), FILTERS)
        at = np.zeros(best.shape, dtype=np.int64)
        at[np.repeat(np.arange(len(rows)), sizes)[place], found_by] = place
        return classes, np.maximum(best, 0), at

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Raw scores of windows of one length."""
        result = np.zeros(len(windows))
        many = max(1, POSITIONS // windows.shape[1])
        for at in range(0, len(windows), many):
            padded = np.pad(windows[at : at + many], ((0, 0), (0, WIDTH - 1)))
            result[at : at + many] = np.maximum(self._answers(padded).max(axis=1), 0) @ self.weights[:-1] + self.weights[-1]
        return result

    def _chance(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -50, 50)))

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        return self._chance(np.array([self.logits(row[None])[0] for row in rows]))

    def finds(self, classes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which candidates are secrets, from their places in the classes of one or more texts."""
        result = np.zeros(len(starts), dtype=bool)
        for length in np.unique(lengths):
            (same,) = np.nonzero(lengths == length)
            many = max(1, POSITIONS // int(length))
            for at in range(0, len(same), many):
                part = same[at : at + many]
                result[part] = self._chance(self.logits(_windows(classes, starts[part], int(length)))) >= self.threshold
        return result

    def learn(self, rows: list[list[np.ndarray]]) -> None:
        """Gradient steps with momentum on ``rows`` of each sort, in a fixed random order.

        Each row is taken at least once, and those of the rarer sorts again and again.
        """
        draw = np.random.default_rng(7)
        past = [np.zeros_like(self.filters), np.zeros_like(self.weights)]
        sorts = [sort for sort, some in enumerate(rows) if some]
        many = {sort: int(np.clip(-(-len(rows[sort]) // STEPS), *BATCH)) for sort in sorts}
        steps = max([STEPS, *(-(-len(rows[sort]) // many[sort]) for sort in sorts)])
        orders = {sort: np.resize(draw.permutation(len(rows[sort])), steps * many[sort]).reshape(steps, -1) for sort in sorts}
        labels = np.concatenate([np.full(many[sort], sort == SECRET) for sort in sorts])
        shares = np.concatenate([np.full(many[sort], WEIGHT[sort] / many[sort]) for sort in sorts])
        filters = np.arange(FILTERS)
        for step in range(steps):
            batch = [rows[sort][row] for sort in sorts for row in orders[sort][step]]
            if step % 2:
                batch = _between_others(batch, draw.permutation(len(batch)))
            classes, pooled, at = self._pool(batch)
            error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights[:-1] + self.weights[-1], -50, 50))) - labels) * shares
            back = error[:, None] * self.weights[:-1] * (pooled > 0)
            slopes = [np.zeros_like(self.filters), np.append(error @ pooled, error.sum()).astype(np.float32)]
            for place in range(WIDTH):
                cell = classes[at + place].astype(np.int64) * FILTERS + filters
                slopes[0][place] = np.bincount(cell.ravel(), back.ravel(), _CLASSES * FILTERS).reshape(_CLASSES, FILTERS)
            for value, speed, slope in zip((self.filters, self.weights), past, slopes, strict=True):
                speed *= 0.9
                speed -= RATE * slope
                value += speed

    def calibrate(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        """Fit the probability to ``labels`` and set the threshold; see :meth:`calibrate_scores`."""
        self.calibrate_scores(np.array([self.logits(row[None])[0] for row in rows]), labels, np.ones(len(rows)))

    def calibrate_scores(self, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Fit the probability to the ``labels`` of raw scores and set a threshold of recall ``MIN_RECALL`` or more.

        Where secrets and other candidates lie apart, the threshold is halfway between them,
        which leaves room for secrets of other kinds.
        """
        for _ in range(500):
            error = (self._chance(scores) - labels) * weights / weights.sum()
            self.slope -= 0.05 * float((error * scores).sum())
            self.shift -= 0.05 * float(error.sum())

        def score_above(label: int, share: float) -> float:
            """The least score that has more than ``share`` of the label's weight at or below it."""
            order = np.argsort(scores[labels == label])
            sums = np.cumsum(weights[labels == label][order])
            at = np.searchsorted(sums, share * sums[-1] * (1 + 1e-12), side="right")
            return scores[labels == label][order][min(at, len(order) - 1)]

        high, low = score_above(1, 1 - MIN_RECALL), score_above(0, MIN_PASSED_BY)
        self.threshold = float(self._chance(np.array((min(low, high) + high) / 2)))


def _candidates(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[tuple[int, int, bool]]:
    """``(start, end, found by a rule)`` of every candidate but the names before secrets, such as ``password``.

    ``spans`` are the rules' findings.  Both are in order of place, so each finding is met by few candidates.
    """
    spans = sorted(spans)
    first = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while first < len(spans) and spans[first][2] <= start:
            first += 1
        known = touched = False
        at = first
        while at < len(spans) and spans[at][0] < end:
            touched |= spans[at][2] > start
            known |= spans[at][1] < end and spans[at][2] > start
            at += 1
        if known or not touched:
            yield start, end, known


def _redrawn(window: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The window of a secret with random letters and digits instead, as long or shorter."""
    length = int(draw.integers(LEAST, max(LEAST, len(window) - BEFORE - AFTER) + 1))
    return np.concatenate([window[:BEFORE], draw.choice(_RANDOM, length), window[len(window) - AFTER :]])


def _between_others(windows: list[np.ndarray], others: np.ndarray) -> list[np.ndarray]:
    """Each candidate between the characters around another one."""
    return [
        np.concatenate([windows[other][:BEFORE], one[BEFORE:-AFTER], windows[other][-AFTER:]]) for one, other in zip(windows, others, strict=True)
    ]


def _sorted_windows(text: str) -> list[tuple[int, bytes]]:
    """Sort and character classes of every candidate of a text, with its surroundings."""
    classes = _classes_of(text).tobytes()
    context = classes.translate(_AS_CONTEXT)
    own, after = BEFORE, BEFORE + AFTER
    return [
        (SECRET if known else NUMBER if DIGIT.search(text, start, end) else WORD, context[start : start + own] + classes[start + own : end + own] + context[end + own : end + after])
        for start, end, known in _candidates(text, list(_rule_matches(text)))
    ]


def _learn_round(network: CharacterNetwork, docs: DataFrame, shares: int) -> set[bool]:
    """Let ``shares`` copies of the network learn from all candidates in ``docs`` and average them.

    Returns which labels there were.  Equal windows meet in one share, so the result does not
    depend on how ``docs`` is partitioned.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {window for text in batch.column("text") for window in _sorted_windows(text.as_py() or "")}
            if found:
                sorts, classes = zip(*found, strict=True)
                yield pa.record_batch([pa.array(sorts, pa.int32()), pa.array(classes, pa.binary())], ["sort", "classes"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {window for batch in batches for window in zip(batch.column("sort").to_pylist(), batch.column("classes").to_pylist(), strict=True)}
        if not found:
            return
        rows = [[], [], []]
        for sort, classes in sorted(found):
            rows[sort].append(np.frombuffer(classes, dtype=np.uint8))
        draw = np.random.default_rng(8)
        rows[SECRET] += [_redrawn(window, draw) for window in rows[SECRET]]
        copy = CharacterNetwork(network.filters.copy(), network.weights.copy())
        copy.learn(rows)
        values = np.concatenate([copy.filters.ravel(), copy.weights]).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_pylist([{"secrets": bool(rows[SECRET]), "others": bool(rows[WORD] or rows[NUMBER]), "learned": values}])

    dealt = docs.mapInArrow(windows, "sort int, classes binary").repartition(shares, "classes")
    copies = dealt.mapInArrow(learn, "secrets boolean, others boolean, learned binary").collect()
    if copies:
        learned = np.mean([np.frombuffer(values, dtype=np.float32) for values in sorted(bytes(row.learned) for row in copies)], axis=0, dtype=np.float64)
        size = network.filters.size
        network.filters = learned[:size].reshape(network.filters.shape).astype(np.float32)
        network.weights = learned[size:].astype(np.float32)
    return {True for row in copies if row.secrets} | {False for row in copies if row.others}


def _count_scores(network: CharacterNetwork, docs: DataFrame) -> list:
    """How many candidates of each ``sort`` in ``docs`` have a ``score``, both as they stand and between the words around the one before."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = Counter()
        for batch in batches:
            by_length = {}
            for text in batch.column("text"):
                found = _sorted_windows(text.as_py() or "")
                for (sort, classes), (_, other) in zip(found, found[-1:] + found[:-1], strict=True):
                    by_length.setdefault(len(classes), []).extend([(sort, classes), (sort, other[:BEFORE] + classes[BEFORE:-AFTER] + other[-AFTER:])])
            for length, found in by_length.items():
                sorts, classes = zip(*found, strict=True)
                windows = np.frombuffer(b"".join(classes), dtype=np.uint8).reshape(-1, length)
                times.update(zip(sorts, np.floor(network.logits(windows) * SCORE_STEPS).astype(int).tolist(), strict=True))
        if times:
            yield pa.RecordBatch.from_pylist([{"sort": sort, "score": score, "times": many} for (sort, score), many in times.items()])

    counts = docs.mapInArrow(score, "sort bigint, score bigint, times bigint").groupBy("sort", "score")
    return counts.agg(F.sum("times").alias("times")).orderBy("sort", "score").collect()


def train(docs: DataFrame) -> CharacterNetwork | None:
    """Learn from all candidates in ``docs``, and calibrate on those of a part of the texts left out for it.

    Returns None if there are no secrets or no others to learn or calibrate on.
    """
    length = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    texts = docs.select("text").where("text is not null")
    network, labels = CharacterNetwork(), set()
    for number in range(1, PARTS):
        labels |= _learn_round(network, texts.where(part == number), 1 + length // PARTS // SHARE)
    if len(labels) < 2:
        return None
    counts = _count_scores(network, texts.where(part == 0))
    sorts, scores, times = (np.array([row[name] for row in counts]) for name in ("sort", "score", "times"))
    if len(set(sorts == SECRET)) < 2:
        return None
    totals = np.bincount(sorts, times, 3)
    network.calibrate_scores(scores / SCORE_STEPS, sorts == SECRET, np.array(WEIGHT)[sorts] * times / totals[sorts])
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``rules`` and ``learned``, arrays of (start, end, kind) in characters.

    ``learned`` has the candidates over the network's threshold that no rule's span touches;
    it is empty without a network.  A null or empty text has no spans.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rules, learned = [], []
            texts, tried, length = [], [], 0
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                spans = list(_rule_matches(text))
                rules.append([dict(start=start, end=end, kind=kind) for start, _, end, kind in spans])
                learned.append([])
                if network:
                    texts.append(_classes_of(text))
                    tried += [(row, start, end, length) for start, end, known in _candidates(text, spans) if not known]
                    length += len(texts[-1])
                if tried and (len(tried) >= GATHERED or row == len(batch) - 1):
                    _, starts, ends, shifts = np.array(tried).T
                    for place in np.nonzero(network.finds(np.concatenate(texts), starts + shifts, ends - starts))[0]:
                        at, start, end, _ = tried[place]
                        learned[at].append(dict(start=start, end=end, kind=LEARNED))
                    texts, tried, length = [], [], 0
            ids = batch.column("doc_id").cast(pa.int64())
            yield pa.record_batch([ids, pa.array(rules, span), pa.array(learned, span)], ["doc_id", "rules", "learned"])

    kind = "array<struct<start:int,end:int,kind:string>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, rules {kind}, learned {kind}")
