"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is the product of its letters' vectors,
each permuted by its place; a text is the sum of its n-grams, and a language the sum of its
training texts. A text gets the language whose prototype has the largest cosine with it.

Letters are compared in lower case; everything else separates words. Learning uses a sample of
at most ``sample`` labelled texts, chosen by a hash of the text; predictions read whole texts.

Defined results: a null text, one without a letter, or any text while nothing could be learned is
``und`` with score 0. Rows that repeat a ``doc_id`` are predicted each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import held_out, read_table

DIMENSIONS, PLACES = 1024, 3
_SLOTS = 1 << 10            # letters beyond Latin and Greek share slots by their low bits
_BATCH = 64                 # texts whose n-grams are bundled by one matrix product


@cache
def _letters() -> np.ndarray:
    """The slot of every code point; 0 for what is not a letter."""
    points = np.arange(0x110000)
    slots = np.where(points < _SLOTS // 2, points, _SLOTS // 2 + points % (_SLOTS // 2))
    is_letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(is_letter, slots, 0).astype(np.int64)


@cache
def _letter_vectors() -> np.ndarray:
    """One table per place in an n-gram: the letters' vectors, rotated by the place."""
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (_SLOTS, DIMENSIONS))
    return np.stack([np.roll(vectors, place, axis=1) for place in range(PLACES)])


def _ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text that hold a letter, and how often each occurs."""
    points = np.frombuffer(f"  {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    slots = _letters()[points]
    slots = slots[(slots > 0) | (np.roll(slots, 1) > 0)]        # one gap between words
    slots = np.concatenate([[0], slots])
    if len(slots) < PLACES:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (slots[:-2] * _SLOTS + slots[1:-1]) * _SLOTS + slots[2:]
    return np.unique(codes[codes > 0], return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The bundled vector of each text; all zero if it has no letter."""
    found = [_ngrams(t) for t in texts]
    codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
    counts = np.zeros((len(texts), len(codes)), np.float32)
    counts[np.repeat(np.arange(len(texts)), [len(c) for c, _ in found]), where] = np.concatenate([n for _, n in found])
    bundled = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i in range(0, len(codes), 4096):                        # bounded memory for any alphabet
        part, tables = codes[i:i + 4096], _letter_vectors()
        bound = tables[0][part // _SLOTS**2] * tables[1][part // _SLOTS % _SLOTS] * tables[2][part % _SLOTS]
        bundled += counts[:, i:i + 4096] @ bound.astype(np.float32)
    return bundled


def learn_prototypes(labelled: DataFrame, sample: int = 20_000) -> dict[str, np.ndarray]:
    """Unit prototypes by language, from ``labelled`` (text, lang) without null labels."""
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(0, len(batch), _BATCH):
                part = batch.iloc[i:i + _BATCH]
                vectors = text_vectors(list(part["text"]))
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
                for lang, rows in part.reset_index(drop=True).groupby("lang").groups.items():
                    sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "total": total})

    sums = (chosen.select("text", "lang").mapInPandas(bundle, "lang string, place int, total double")
            .groupBy("lang", "place").agg(F.sum("total").alias("total")).groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("total"))
            .select("lang", "total.total"))
    found = {r["lang"]: np.array(r["total"]) for r in sums.collect()}     # one row per language
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its cosine ``score`` (0 to 1) in place of the text column."""
    names = np.array(["und", *prototypes], object)
    profiles = np.stack([np.zeros(DIMENSIONS), *prototypes.values()]).astype(np.float32).T
    rest = [c for c in docs.columns if c != text]

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = [], []
            for i in range(0, len(batch), _BATCH):
                vectors = text_vectors(list(batch[text].iloc[i:i + _BATCH]))
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ profiles / np.maximum(norms, 1)[:, None]
                cosines[norms > 0, 0] = -2 if len(names) > 1 else 0         # a text with letters has a language
                best.append(np.where(norms > 0, cosines.argmax(axis=1), 0))
                score.append(np.clip(cosines[np.arange(len(best[-1])), best[-1]], 0, 1))
            best, score = (np.concatenate(x) if x else np.empty(0, int) for x in (best, score))
            yield batch[rest].assign(lang_pred=names[best], score=score.astype(float))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    return docs.mapInPandas(predict, f"{fields}, lang_pred string, score double")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from two of three folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    prototypes = learn_prototypes(docs.where("not held_out and lang is not null and text is not null"))
    return predict_language(docs.select("doc_id", "held_out", "text"), prototypes)
