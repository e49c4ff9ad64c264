"""Toxicity by a weighted lexicon.

Texts are folded first: case, letters of other scripts that look like Latin ones, and digits and
signs that stand for letters. An Aho-Corasick automaton then finds all lexicon entries in one pass.
An entry inside an exception phrase doesn't count. The summed weights and their density in the
text give the score.

The lexicon holds the folded words that occur in many more toxic texts than expected, and is learned
from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.words import chunks

#: Letters of other scripts that look like the Latin letters below them.
LOOKALIKES = ("авекмнорстухіјѕԁɡαοευικρτνӏ", "abekmhopctyxijsdgaoeuikptvl")
#: Digits and a sign written for letters.
SUBSTITUTES = ("0134578@", "oieastba")
BLANKS = "\t\n\x0b\x0c\r!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~"
_FOLD = str.maketrans(LOOKALIKES[0] + SUBSTITUTES[0] + BLANKS, LOOKALIKES[1] + SUBSTITUTES[1] + " " * len(BLANKS))
#: Everyday phrases in which a harsh word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "class clown", "loser bracket", "trash collection")
#: At most so many labelled texts are used for learning, drawn by a hash of their id.
LEARN_ROWS = 12_000
ENTRY_CHARS = range(3, 40)


def fold(text: str | None) -> str:
    """The text as the automaton reads it, with spaces around every word."""
    return " " + (text or "").lower().translate(_FOLD) + " "


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slopes: tuple[float, float, float] = (-3.0, 2.0, 1.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry} ", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)) - 1, None))
        if len(found):
            found.make_automaton()
        return found

    def features(self, automaton, text: str | None) -> tuple[float, float]:
        """Summed weight, and weight in a thousand characters, both as logarithms."""
        folded = fold(text)
        hits = list(automaton.iter(folded)) if len(automaton) else []
        spared = [(end - size, end) for end, (size, weight) in hits if weight is None]
        total = sum(w for end, (_, w) in hits if w is not None and not any(a < end <= b for a, b in spared))
        return math.log1p(total), math.log1p(1000 * total / (len(folded) + 100))

    def score(self, features: np.ndarray) -> np.ndarray:
        z = self.slopes[0] + features @ np.array(self.slopes[1:])
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def learn_lexicon(rows: Iterable[tuple[str | None, int]]) -> dict[str, float]:
    """Weights of the words that mark toxic texts: how many times likelier a toxic text is to hold
    them, as logarithms."""
    seen, sizes = (Counter(), Counter()), [0, 0]
    for text, toxic in rows:
        seen[toxic].update(w for w in set(fold(text).split()) if len(w) in ENTRY_CHARS)
        sizes[toxic] += 1
    least = min(5, max(3, sizes[1] // 100))  # a word in fewer toxic texts may be there by chance
    odds = {w: math.log((n + 0.5) / (sizes[1] + 1)) - math.log((seen[0][w] + 0.5) / (sizes[0] + 1)) for w, n in seen[1].items() if n >= least}
    return {w: round(weight, 4) for w, weight in sorted(odds.items()) if weight > 3}


def learn(rows: Sequence[tuple[str | None, int]]) -> ToxicityModel:
    """Learns a lexicon from every other row, how to read its weights from the remaining rows, for
    which they are as good as for new texts, and then the lexicon from all rows. Without toxic rows
    nothing is toxic."""
    model = ToxicityModel(learn_lexicon(rows[::2]))
    automaton = model.automaton()
    x = np.array([(1.0, *model.features(automaton, t)) for t, _ in rows[1::2]]).reshape(-1, 3)
    y = np.array([label for _, label in rows[1::2]], float)
    slopes, pull = np.zeros(3), np.array([1e-3, 0.1, 0.1])
    if 0 < y.sum() < len(y):
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ slopes, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (y - p) - pull * slopes)
            slopes += step * min(1, 2 / np.abs(step).max())
        model.slopes = tuple(slopes.tolist())
    return ToxicityModel(learn_lexicon(rows), slopes=model.slopes)


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = LEARN_ROWS) -> list[tuple[str | None, int]]:
    """A bounded draw of (text, toxic) by a hash of `doc_id`; rows without a label are left out."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    return [(r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.text or ""))]


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `score` from 0 to 1. NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in chunks(batch, "text"):
                found = np.array([model.features(automaton, t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(model.score(found))], names=["id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {id_type}, score double")
    return out.withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            for part in chunks(batch, "text"):
                found = np.array([model.features(automaton, t) for t in part.column("text").to_pylist()])
                yield part.filter(pa.array(model.score(found) < threshold))

    return docs.mapInArrow(run, docs.schema)
