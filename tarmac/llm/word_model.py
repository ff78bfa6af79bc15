"""Scoring documents with an n-gram language model of words learned from the corpus.

A text is a sequence of words and one end. The probability of a word given the words before it mixes
how often it followed them in training with its probability after a shorter context, down to the
add-one unigram probability, which alone gives the ``base`` score:

    p(w | context) = (count(context w) + prior * p(w | shorter context)) / (count(context) + prior)

Documents are read in blocks. A block sends each of its distinct n-grams once, with its count in
training texts, to the part of the model that the n-gram's hash names. A part adds up the counts of
all blocks, stores its n-grams in compact levels (see ``ngram_trie``) and answers every block in the
order in which it asked. All n-grams of the training texts are kept. Neither a frequent word nor a
frequent context gathers in one task, and the number of parts grows with the corpus.

Defined results: a null or empty text is one end. Rows that repeat a ``doc_id`` are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.corpus import held_out, read_table
from tarmac.llm.ngram_trie import NgramTrie, probability
from tarmac.sources.snapshots import stage_table

BLOCK_ROWS = 4096               # bounds the texts and words that a task holds at once
PART_TOKENS = 4_000_000         # bounds the n-grams that one part of the model gets
_START, _END = b"  ", b" "      # no word holds a blank
_MIX = np.uint64(0x9E3779B97F4A7C15)    # 2**64 divided by the golden ratio, for multiplicative hashing


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of some texts, one text after the other, and the tokens per text."""
    index: dict[bytes, int] = {_END: 0}
    places = [np.array([index.setdefault(w, len(index)) for w in (t or "").encode().lower().split()] + [0], np.int32)
              for t in texts]
    hashes = np.fromiter(map(xxh3_64_intdigest, index), np.uint64, len(index))
    return hashes[np.concatenate(places)], np.fromiter(map(len, places), np.int64, len(places))


def _ngrams(tokens: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The n-gram of ``size`` that ends at each token; single words keep their whole hash."""
    if size == 1:
        return tokens
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    context = np.zeros(len(tokens), np.uint64)
    for back in range(size - 1, 0, -1):
        context = context * _MIX + np.where(place >= back, np.roll(tokens, back), np.uint64(xxh3_64_intdigest(_START)))
    return context >> np.uint64(32) << np.uint64(32) | tokens & np.uint64(0xFFFFFFFF)


def _by_part(ngrams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams ordered by part, the part of each, and where every given n-gram is among them."""
    distinct, where = np.unique(ngrams, return_inverse=True)
    part = ((distinct * _MIX >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], part[order], place[where]


def score_texts(docs: DataFrame, order: int = 2, prior: float = 100.0) -> DataFrame:
    """``docs`` (doc_id, text, held_out) with counts, the base score and the model's log10 score.

    ``order`` is the number of words in the longest n-gram, ``prior`` the weight of the shorter context.
    """
    row = F.monotonically_increasing_id()
    # Rows of one input partition that follow each other. Another read may split the input otherwise,
    # so the numbers are stored.
    blocks = stage_table(docs.select("doc_id", "text", "held_out", (row - row % BLOCK_ROWS).alias("block")), "blocks")
    length = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    n_all, n_tokens, ends = blocks.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in (
        length, F.when(~F.col("held_out"), length), (~F.col("held_out")).cast("int")))).first()
    parts = 1 + n_all // PART_TOKENS

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("block"):
                tokens, lengths = _tokens(rows["text"])
                trained = np.repeat(~rows["held_out"].to_numpy(bool), lengths)
                for size in range(1, order + 1):
                    ngrams, part, place = _by_part(_ngrams(tokens, lengths, size), parts)
                    counts = np.bincount(place[trained], minlength=len(ngrams)).astype(np.int32)
                    found, starts = np.unique(part, return_index=True)
                    yield pd.DataFrame({
                        "size": size, "part": found, "block": block, "ngrams": [x.tobytes() for x in np.split(ngrams, starts[1:])],
                        "counts": [x.tobytes() for x in np.split(counts, starts[1:])]})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        ngrams = np.frombuffer(b"".join(asked["ngrams"]), np.uint64)
        counts = np.frombuffer(b"".join(asked["counts"]), np.int32)
        known, where = np.unique(ngrams[counts > 0], return_inverse=True)
        sums = np.bincount(where, counts[counts > 0], len(known))
        if asked["size"].iloc[0] == 1:                  # words are counted exactly
            at = np.minimum(np.searchsorted(known, ngrams), max(0, len(known) - 1))
            found = np.where(known[at] == ngrams, sums[at], 0).astype(np.int64) if len(known) else np.zeros(len(ngrams), np.int64)
        else:
            found = NgramTrie(known, sums / max(1, n_tokens)).find(ngrams)
        ends_at = np.cumsum([len(x) // 8 for x in asked["ngrams"]])
        out = asked[["size", "part", "block"]].assign(found=[x.tobytes() for x in np.split(found, ends_at[:-1])], kinds=0)
        out.iloc[0, out.columns.get_loc("kinds")] = len(known)
        return out

    answers = stage_table(
        blocks.mapInPandas(ask, "size int, part long, block long, ngrams binary, counts binary").groupBy("size", "part")
        .applyInPandas(answer, "size int, part long, block long, found binary, kinds long"), "ngram-answers")
    n_types = answers.where("size = 1").agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]

    def score(texts: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        tokens, lengths = _tokens(texts["text"])
        starts = np.cumsum(lengths) - lengths
        answered = answered.sort_values("part")
        for size in range(1, order + 1):
            found = b"".join(answered["found"][answered["size"] == size])
            place = _by_part(_ngrams(tokens, lengths, size), parts)[2]
            if size == 1:
                counts = np.frombuffer(found, np.int64)[place]
                known, model = counts > 0, (counts + 1) / (n_tokens + n_types + 1)
                base = np.log10(model)
            else:
                context = np.roll(counts, 1)            # how often the words before this one occurred
                context[starts] = ends
                counts = probability(np.frombuffer(found, np.uint16)[place]) * n_tokens
                model = (counts + prior * model) / (context + prior)
        return pd.DataFrame({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": lengths,
            "n_known": np.add.reduceat(known.astype(np.int64), starts), "train_tokens": n_tokens,
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(model), starts)})

    return blocks.groupBy("block").cogroup(answers.select("block", "size", "part", "found").groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scores_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs.select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out")))
