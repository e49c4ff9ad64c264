"""Personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their usual form.
The random field then labels all words that hold a digit or an at sign. Neighbouring ones
share potentials, and so do distant ones that repeat each other or share their last digits, so a
number recognised in one place is recognised in its other, less regular forms. Loopy message passing settles the
labels of a document together. The field is trained by pseudo-likelihood on what the patterns find
in a bounded draw of texts; it adds spans and never removes one.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.words import chunks, split_words

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the at sign of an e-mail address, and what must follow it.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: The other kinds. An IP address starts where a run of digits does, so a long run is read once.
PATTERNS = (
    re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    re.compile(r"[0-9]([\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
NEEDED = (".", "", "+")
#: Texts that the field is trained on, drawn by a hash of their id.
LEARN_ROWS = 3000
#: Longer texts, in code points, are not trained on.
LEARN_LENGTH = 100_000
#: Probability from which a label of the field becomes a span.
SURE = 0.95
ROUNDS = 8
#: Apart by this, the places of all texts of a batch share one line of numbers.
TEXT_STEP = 1 << 40
Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: int, found: str) -> bool:
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = _digits(found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 8 <= len(digits) <= 15


def _addresses(text: str) -> Iterator[Span]:
    """E-mail addresses, found from each at sign outwards, so that text without any is passed over."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = free + len(text[free:sign].rstrip(MAILBOX))
        found = DOMAIN.match(text, sign + 1) if start < sign else None
        if found:
            yield 0, start, found.end()
        free = found.end() if found else sign + 1
        sign = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all that the patterns find, by kind, then place, in code points. Takes time
    in proportion to the text."""
    out = list(_addresses(text))
    for kind, (pattern, needed) in enumerate(zip(PATTERNS, NEEDED, strict=True), 1):
        if needed in text:
            out += [(kind, *m.span()) for m in pattern.finditer(text) if _holds(kind, m[0])]
    return out


def word_features(word: str) -> list[float]:
    """What the field sees of a word."""
    n = sum(c in "0123456789" for c in word)
    letters = sum(c.isalpha() for c in word)
    sizes = [a <= n <= b for a, b in ((0, 0), (1, 3), (4, 7), (8, 11), (12, 15), (16, 19), (20, 10**9))]
    signs = ["@" in word, "." in word.rpartition("@")[2] and "@" in word, word.count(".") >= 3, word[:1] == "+", "(" in word, "-" in word, '"' in word or "=" in word]
    return [1.0, *map(float, sizes), *map(float, signs), float(letters > 0), float(letters > 3)]


@dataclass
class Nodes:
    """The words of a batch that may be personal data, with links to the next one nearby and to the next that
    repeats it or its last digits."""

    text: np.ndarray
    start: np.ndarray
    words: list[str]
    near: np.ndarray
    alike: np.ndarray

    @property
    def features(self) -> np.ndarray:
        return np.array([word_features(w) for w in self.words]).reshape(len(self.words), len(word_features("")))


def find_nodes(texts: pa.Array) -> Nodes:
    words = split_words(texts)
    wanted = np.zeros(256, bool)
    wanted[[64, *range(48, 58)]] = True
    marks = np.concatenate([[0], np.cumsum(wanted[words.data])])
    picked = np.flatnonzero(marks[words.ends] > marks[words.starts])
    points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    text = np.searchsorted(words.at, picked, side="right") - 1
    start = points[words.starts[picked]] - points[words.text_at[text]]
    raw = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[picked], words.ends[picked], strict=True)]
    close = np.flatnonzero((text[1:] == text[:-1]) & (np.diff(picked) <= 2))
    seen: dict[tuple[int, str], int] = {}
    alike = []
    for i, (t, word) in enumerate(zip(text.tolist(), raw, strict=True)):
        digits = _digits(word)
        name = (t, digits[-7:] if len(digits) >= 7 else word)
        if name in seen:
            alike.append((seen[name], i))
        seen[name] = i
    return Nodes(text, start, raw, np.stack([close, close + 1], axis=1), np.array(alike, int).reshape(-1, 2))


@dataclass
class SkipChainField:
    """Log-potentials: of a word's features with a label, and of the labels of linked words."""

    words: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Probabilities of each label (0: none, then `KINDS`) for each word."""
        own = nodes.features @ self.words
        links = np.concatenate([nodes.near, nodes.alike])
        bond = np.concatenate([np.repeat(self.near[None], len(nodes.near), 0), np.repeat(self.alike[None], len(nodes.alike), 0)])
        source = np.concatenate([links[:, 0], links[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0]])
        bond = np.concatenate([bond, bond.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            sent = belief[source] - message[back]
            message = np.logaddexp.reduce(sent[:, :, None] + bond, axis=1)
            message -= message.max(axis=1, keepdims=True)
        belief = own.copy()
        np.add.at(belief, target, message)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)


def pattern_labels(nodes: Nodes, spans: list[list[Span]]) -> np.ndarray:
    """For each word 1 + the first kind with a span that overlaps it, else 0."""
    labels = np.zeros(len(nodes.words), int)
    begin = nodes.text * TEXT_STEP + nodes.start
    end = begin + np.array([len(w) for w in nodes.words], int)
    for kind in reversed(range(len(KINDS))):
        places = [(t * TEXT_STEP + a, t * TEXT_STEP + b) for t, found in enumerate(spans) for k, a, b in found if k == kind]
        if places:  # those of one kind are in order and apart
            starts, ends = np.array(places).T
            last = np.searchsorted(starts, end) - 1
            labels[(last >= 0) & (ends[last] > begin)] = kind + 1
    return labels


def train_field(texts: Sequence[str | None]) -> SkipChainField:
    """Fits the field so that each label is likely given its word and the labels of linked words."""
    nodes = find_nodes(pa.array(texts, pa.large_string()))
    spans = [pattern_spans(t or "") for t in texts]
    labels = pattern_labels(nodes, spans)
    n, hot = len(KINDS) + 1, np.eye(len(KINDS) + 1)
    width = len(word_features(""))
    around = []
    for links in (nodes.near, nodes.alike):
        seen = np.zeros((len(labels), n))
        for a, b in ((0, 1), (1, 0)):
            np.add.at(seen, links[:, a], hot[labels[links[:, b]]])
        around.append(seen)
    x = np.concatenate([nodes.features, *around], axis=1)
    weights = np.zeros((width + 2 * n, n))
    for _ in range(400 if len(labels) else 0):
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        weights += 0.5 * (x.T @ (hot[labels] - p) / len(labels) - 1e-4 * weights)
    near, alike = weights[width : width + n], weights[width + n :]
    return SkipChainField(weights[:width], (near + near.T) / 2, (alike + alike.T) / 2)


def find_spans(texts: pa.Array, field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and all spans with those that the field adds."""
    plain = texts.cast(pa.large_string()).fill_null("").to_pylist()
    base = [pattern_spans(t) for t in plain]
    every = [list(b) for b in base]
    nodes = find_nodes(texts)
    if nodes.words:
        chance = field.marginals(nodes)
        for i in np.flatnonzero((chance[:, 1:].max(axis=1) >= SURE) & (pattern_labels(nodes, base) == 0)):
            core = nodes.words[i].strip(".,;:!?\"'*#$%&|<>[]{}")
            start = int(nodes.start[i]) + nodes.words[i].find(core)
            t, end = int(nodes.text[i]), start + len(core)
            if core:
                every[t].append((int(chance[i, 1:].argmax()), start, end))
    return [(b, sorted(e)) for b, e in zip(base, every, strict=True)]


def personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `base` (found by patterns) and `spans` (all), lists of kind, start and
    end in code points, by kind, then place. NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in chunks(batch, "text"):
                found = find_spans(part.column("text"), field)
                columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in row[c]] for row in found], kind) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", "base", "spans"])

    id_type, spans = docs.schema[id_col].dataType.simpleString(), "array<struct<kind: string, start: long, end: long>>"
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, base {spans}, spans {spans}")
    return out.withColumnRenamed("id", id_col)


def learn_field(docs: DataFrame, limit: int = LEARN_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SkipChainField:
    """Trains on at most `limit` texts of at most `LEARN_LENGTH` code points, drawn by a hash of their id. Of
    texts that share an id, only the least is drawn; those without one are not."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= LEARN_LENGTH)
    drawn = texts.where("id is not null").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(limit)
    rows = texts.join(F.broadcast(drawn), "id", "left_semi").groupBy("id").agg(F.min("text")).collect()
    return train_field([r[1] for r in sorted(rows)])
