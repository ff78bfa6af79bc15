"""Finding secrets: passwords, tokens and keys that were left in texts.

Three patterns find what names itself: a value assigned to a password or token (``assign``), an access
key with its usual beginning (``access``) and long hexadecimal strings (``hex``). Two Markov models of
characters find the rest (``random``): one of random strings, learned from the values that the
patterns found, one of ordinary identifiers, learned from the other long words of the same texts. A
long word is reported if the first model makes it at least ``odds`` times as likely as the second.

The models are sums of character pairs over all texts. They have a fixed size, so they reach every
task whatever the size of the corpus. Where the patterns find nothing, random strings are taken to
hold every character equally often.

Defined results: a null or empty text holds nothing. Spans count characters, the end not included. A
word that overlaps a pattern's span is not reported again. Rows that repeat a ``doc_id`` are judged
each. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_NAMES = (b"passw", b"secret", b"token", b"api")        # every assignment holds one of them
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_WORD = re.compile("[A-Za-z0-9+/_=-]{16,}")
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_SIZE = len(_CHARACTERS)
_NUMBER = np.zeros(128, np.int64)
_NUMBER[[ord(c) for c in _CHARACTERS]] = range(_SIZE)

Span = tuple[int, int, int]         # start, place of the kind in KINDS, end


def pattern_spans(text: str) -> tuple[list[Span], list[str]]:
    """What the patterns find, in order, and the secret part of each."""
    found = []
    lowered = text.encode().lower()
    if any(name in lowered for name in _NAMES):
        found += [((m.start(), 0, m.end()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [((m.start(), 1, m.end()), m[0]) for m in _ACCESS.finditer(text)]
    found += [((m.start(), 2, m.end()), m[0]) for m in _HEX.finditer(text)]
    found.sort()
    return [span for span, _ in found], [value for _, value in found]


def other_words(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """The long words of a text that overlap none of the ``spans``."""
    words = [m.span() for m in _WORD.finditer(text)]
    return [(a, b) for a, b in words if not any(start < b and a < end for start, _, end in spans)] if spans else words


def _pairs(word: str) -> np.ndarray:
    """A number for each pair of neighbouring characters."""
    numbers = _NUMBER[np.frombuffer(word.encode("ascii"), np.uint8)]
    return numbers[:-1] * _SIZE + numbers[1:]


def _pair_counter(ratios: np.ndarray | None):
    """Counts character pairs of the patterns' values and of ordinary words: the long words that
    ``ratios`` don't already call random."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            for text in batch["text"]:
                spans, values = pattern_spans(text)
                for value in values:
                    np.add.at(counts[1], _pairs(value), 1)
                for start, end in other_words(text, spans):
                    pairs = _pairs(text[start:end])
                    if ratios is None or ratios[pairs].sum() <= 0:
                        np.add.at(counts[0], pairs, 1)
        row, pair = np.nonzero(counts)
        yield pd.DataFrame({"random": row == 1, "pair": pair, "n": counts[row, pair]})

    return count


def learn_ratios(texts: DataFrame) -> np.ndarray:
    """For each pair of characters, how much likelier random strings than identifiers make the second
    after the first, as a natural logarithm.

    The second of two passes leaves out the secrets among the words that the first took for ordinary.
    """
    ratios = None
    for _ in range(2):
        rows = (texts.mapInPandas(_pair_counter(ratios), "random boolean, pair int, n long")
                .groupBy("random", "pair").agg(F.sum("n").alias("n")))
        counts = np.zeros((2, _SIZE * _SIZE))
        for row in rows.collect():
            counts[int(row["random"]), row["pair"]] += row["n"]
        after = counts.reshape(2, _SIZE, _SIZE)
        often = after.sum(axis=1, keepdims=True) + 1    # pairs not seen follow how often the second character is
        after = after + _SIZE * often / often.sum(axis=2, keepdims=True)
        logs = np.log(after / after.sum(axis=2, keepdims=True))
        ratios = (logs[1] - logs[0]).ravel()
    return ratios


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, odds: float = 1e6) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the number of spans of each kind, ``pattern_spans`` and
    all ``spans``, written as kind:start:end and joined by commas."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratios, least = learn_ratios(texts.select("text")), log(odds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_random = lru_cache(maxsize=100_000)(lambda word: ratios[_pairs(word)].sum() >= least)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                spans, _ = pattern_spans(text)
                more = [(a, 3, b) for a, b in other_words(text, spans) if is_random(text[a:b])]
                kinds = [kind for _, kind, _ in spans]
                rows.append((*map(kinds.count, range(3)), len(more), _written(spans), _written(sorted(spans + more))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], names=["doc_id", *columns])

    columns = [*(f"n_{kind}" for kind in KINDS), "pattern_spans", "spans"]
    return texts.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                                  "n_hex long, n_random long, pattern_spans string, spans string")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document of the folder, with the digest of those that the patterns find."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "n_random",
                        F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")
