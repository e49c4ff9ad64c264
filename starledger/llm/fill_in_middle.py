"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut only where one of its units ends, a unit being a word with the white space before it.
The ends of a text's units form a boundary set, which returns the place of both cuts. The cuts and
the form of an example follow from the seed and the document's id alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starledger.llm.boundaries import BoundarySet
from starledger.llm.words import chunks, split_words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(frozen=True)
class Shares:
    """How many of 100 texts are cut, and in how many of 100 cut ones the suffix comes first."""

    cut: int = 50
    suffix_first: int = 80


def unit_ends(texts: pa.Array) -> list[np.ndarray]:
    """For every text, the code points up to the end of each unit. White space after the last word
    is a unit of its own."""
    words = split_words(texts)
    first_byte = (words.data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(first_byte)])
    out = []
    for i, (a, b) in enumerate(zip(words.at[:-1], words.at[1:], strict=True)):
        start, end = words.text_at[i], words.text_at[i + 1]
        ends = words.ends[a:b]
        if end > (ends[-1] if len(ends) else start):
            ends = np.append(ends, end)
        out.append(chars[ends] - chars[start])
    return out


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]


def rearrange(text: str, ends: np.ndarray, draw: list[int], shares: Shares) -> tuple[str, int | None, int | None, str]:
    """The form of a text's example, the lengths of its prefix and middle, and the example."""
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draw[2] % 100 >= shares.cut:
        return "plain", None, None, text
    cuts, units = BoundarySet(ends), sorted(d % (len(ends) + 1) for d in draw[:2])
    one, two = (cuts.select(k - 1) if k else 0 for k in units)
    prefix, middle, suffix = text[:one], text[one:two], text[two:]
    if draw[3] % 100 < shares.suffix_first:
        return "spm", one, two - one, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return "psm", one, two - one, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restore(output: str, form: str) -> str:
    """The text that an example was made from."""
    if form == "plain":
        return output
    marks = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    first, rest = output[len(marks[0]) :].split(marks[1], 1)
    second, middle = rest.split(MIDDLE, 1)
    return first + middle + second if form == "psm" else second + middle + first


def fill_in_middle(docs: DataFrame, seed: int, shares: Shares = Shares(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, the number `n` of units in its text, the `form` of its
    example, the characters of its prefix and middle, and the example as `output`. Texts that are
    empty, hold a mark or aren't drawn stay as they are, with form `plain` and no lengths. A NULL text
    counts as empty. Rows without an id share one set of draws, as do rows that repeat an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, texts = part.column("id"), part.column("text")
                rows = [
                    (len(ends), *rearrange(text or "", ends, draws(doc_id, seed), shares))
                    for doc_id, text, ends in zip(ids.to_pylist(), texts.to_pylist(), unit_ends(texts), strict=True)
                ]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                columns = [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(run, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string")
    return out.withColumnRenamed("id", id_col)


def restored(output: str = "output", form: str = "form") -> Column:
    """The texts that examples were made from."""

    @F.pandas_udf(StringType())
    def run(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([restore(o, f) for o, f in zip(outputs, forms, strict=True)], dtype=object)

    return run(output, form)
