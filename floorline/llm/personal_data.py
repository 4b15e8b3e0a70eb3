"""Personal data by fixed patterns and a skip-chain conditional random field over each document."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import identified, read_table, string_sha256

#: Digits of the shortest number that is told from others, and of the longest that can be personal data.
LEAST_DIGITS, MOST_DIGITS = 7, 19
KINDS = ("email", "ip", "card", "phone")
#: Email and ip take each run of their first characters once, whole, and count where the named rest follows it,
#: so that a text that is one long run costs no more than any other.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Documents with digits or an at sign that the field's potentials are counted on.
SAMPLE_DOCUMENTS = 5000
#: Rounds of message passing.
ROUNDS = 8
#: A label other than "none" is reported from this probability on.
MIN_PROBABILITY = 0.7

_CANDIDATE = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_EDGES = "\"'()[]{}<>,.;:!?"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(int(part.lstrip("0")[:4] or 0) <= 255 for part in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return "@" in found if kind == "email" else 9 <= len(digits) <= 15


def _refuted(kind: str, token: str) -> bool:
    """Whether a token has a kind's form but fails its check, such as a card number with a wrong check digit."""
    match = PATTERNS[kind].fullmatch(token)
    return match is not None and match.groupdict("").get("rest") != "" and not _valid(kind, token)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of everything the patterns find and their checks accept, in that order."""
    if not _CANDIDATE.search(text):
        return []
    return [
        (number, match.start(), match.end())
        for number, kind in enumerate(KINDS)
        if (kind != "email" or "@" in text) and (kind != "ip" or "." in text)
        for match in PATTERNS[kind].finditer(text)
        if _valid(kind, match.group())
    ]


def _shape(token: str) -> str:
    """Letters and short numbers as one character each; longer numbers with their length."""
    return re.sub(r"[0-9]+", lambda m: f"<{len(m[0])}>" if len(m[0]) > 3 else "0", re.sub(r"[^\W\d_]+", "a", token))


def _identities(token: str) -> list[str]:
    """What a mention can be known by: the digits of a long number and their endings, or the name before an at sign.

    A number can be written with and without what comes first in it, such as a country
    code. So two numbers are similar if one ends with all digits of the other; the whole comes first here.
    Numbers too long for any of the kinds are known by all their digits only.
    """
    digits = re.sub(r"[^0-9]", "", token)
    if len(digits) >= LEAST_DIGITS:
        return [digits[i:] for i in range(len(digits) - LEAST_DIGITS + 1 if len(digits) <= MOST_DIGITS else 1)]
    return [token.partition("@")[0].lower()] if "@" in token[1:] else []


class Mentions:
    """The latest place of each mention, by what it is known by."""

    def __init__(self):
        self.whole: dict[str, int] = {}
        self.endings: dict[str, int] = {}

    def add(self, identities: list[str], place: int) -> None:
        self.whole.update(dict.fromkeys(identities[:1], place))
        self.endings.update(dict.fromkeys(identities[1:], place))

    def latest(self, identities: list[str]) -> int | None:
        """The place of the latest similar mention."""
        places = [self.whole[x] for x in identities if x in self.whole]
        places += [self.endings[x] for x in identities[:1] if x in self.endings]
        return max(places, default=None)


class Tokens:
    """The tokens of a text that hold a digit or an at sign, with the labels that the patterns give them (0: none)."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        self.places, self.labels = [], []
        spans = sorted((start, end, kind) for kind, start, end in spans)
        at = 0
        for match in _TOKEN.finditer(text):
            token = match.group()
            start = match.start() + len(token) - len(token.lstrip(_EDGES))
            end = match.end() - len(token) + len(token.rstrip(_EDGES))
            if start >= end:
                continue
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            self.places.append((start, end))
            self.labels.append(spans[at][2] + 1 if at < len(spans) and spans[at][0] < end else 0)
        words = [text[a:b] for a, b in self.places]
        self.shapes, identities = [_shape(w) for w in words], [_identities(w) for w in words]
        self.chain = [(i - 1, i) for i in range(1, len(words)) if self.places[i][0] - self.places[i - 1][1] <= 2]
        # A mention is linked to the latest similar one before it, so links grow with mentions, not pairs.
        mentions, recognised = Mentions(), Mentions()
        self.skips = []
        for i, known_by in enumerate(identities):
            if (before := mentions.latest(known_by)) is not None:
                self.skips.append((before, i))
            mentions.add(known_by, i)
            if self.labels[i]:
                recognised.add(known_by, i)
        #: Whether a token has no label of its own but is similar to a recognised mention.
        self.open = [not label and recognised.latest(known_by) is not None for known_by, label in zip(identities, self.labels)]


class SkipChainField:
    """Log potentials: a label given a token's shape, labels of neighbours, and labels of similar distant tokens."""

    def __init__(self, texts: Iterable[str]):
        """Count potentials on texts labelled by the patterns; without texts no label is ever added.

        A token that repeats a recognised mention in another form may be one that the
        patterns miss, so it counts neither as a label nor as a neighbour.
        """
        n = len(KINDS) + 1
        shapes: Counter = Counter()
        chain, skip = np.ones((n, n)), np.ones((n, n)) + 100 * np.eye(n)
        for text in texts:
            tokens = Tokens(text, pattern_spans(text))
            shapes.update((shape, label) for shape, label, unsure in zip(tokens.shapes, tokens.labels, tokens.open) if not unsure)
            for pairs, counts in ((tokens.chain, chain), (tokens.skips, skip)):
                for a, b in pairs:
                    if not (tokens.open[a] or tokens.open[b]):
                        counts[tokens.labels[a], tokens.labels[b]] += 1
        self.unary = {}
        for (shape, label), count in shapes.items():
            self.unary.setdefault(shape, np.full(n, 0.5) + 4.5 * (np.arange(n) == 0))[label] += count
        self.unary = {shape: np.log(counts / counts.sum()) for shape, counts in self.unary.items()}
        self.unknown = np.log(np.array([0.9] + [0.1 / (n - 1)] * (n - 1)))
        self.chain, self.skip = (np.log(c / np.sqrt(np.outer(c.sum(axis=1), c.sum(axis=0)))) for c in (chain, skip))

    def added_spans(self, text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Spans that the patterns missed, by loopy belief propagation; none overlaps a base span."""
        tokens = Tokens(text, base)
        n = len(KINDS) + 1
        edges = np.array(tokens.chain + tokens.skips, int).reshape(-1, 2)
        if not any(label == 0 for label in tokens.labels):
            return []
        unary = np.array([self.unary.get(s, self.unknown) for s in tokens.shapes])
        for i, label in enumerate(tokens.labels):
            if label:
                unary[i] = np.where(np.arange(n) == label, 0.0, -20.0)
            else:
                unary[i, 1:] += [-20.0 * _refuted(kind, text[slice(*tokens.places[i])]) for kind in KINDS]
        pair = np.concatenate([np.tile(self.chain, (len(tokens.chain), 1, 1)), np.tile(self.skip, (len(tokens.skips), 1, 1))])
        forward, backward = np.zeros((len(edges), n)), np.zeros((len(edges), n))
        belief = unary
        for _ in range(ROUNDS if len(edges) else 0):
            forward = _message(belief[edges[:, 0]] - backward, pair)
            backward = _message(belief[edges[:, 1]] - forward, pair.transpose(0, 2, 1))
            belief = unary.copy()
            np.add.at(belief, edges[:, 1], forward)
            np.add.at(belief, edges[:, 0], backward)
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return [
            (int(label) - 1, *place)
            for place, own, label, p in zip(tokens.places, tokens.labels, best, chance.max(axis=1))
            if own == 0 and label and p >= MIN_PROBABILITY
        ]


def _message(belief: np.ndarray, pair: np.ndarray) -> np.ndarray:
    joint = belief[:, :, None] + pair
    top = joint.max(axis=1, keepdims=True)
    message = np.log(np.exp(joint - top).sum(axis=1)) + top[:, 0]
    return message - message.max(axis=1, keepdims=True)


def fit_field(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SkipChainField:
    """Fit on about ``sample`` random documents that hold a digit or an at sign, labelled by the patterns."""
    held = identified(docs).where(F.col("text").rlike("[0-9@]"))
    share = sample / max(1, held.count())
    place = F.shiftrightunsigned(F.xxhash64("doc"), 11) / float(1 << 53)
    return SkipChainField(row.text for row in held.where(place < share).select("text").toLocalIterator())


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """doc_id, base and added: lists of (kind, start, end) in code points, end exclusive, by kind and start.

    ``base`` has what the patterns find; ``added`` what the field labels besides.
    A null or empty text has neither.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(spans)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, added = [], []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                more = sent.value.added_spans(text, spans) if _CANDIDATE.search(text) else []
                base.append(named(spans))
                added.append(named(more))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, span), pa.array(added, span)], ["doc_id", "base", "added"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return identified(docs).select("doc_id", "text").mapInArrow(find, f"doc_id bigint, base {spans}, added {spans}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document: counts, a digest of the patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_field(docs))
    order = F.array(*[F.lit(k) for k in KINDS])
    everything = F.array_sort(
        F.concat("base", "added"),
        lambda a, b: F.when(a["kind"] == b["kind"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])))
        .cast("int"),
    )
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, string_sha256(_listed(F.col("base"))).alias("base_sha256"), _listed(everything).alias("spans"))
