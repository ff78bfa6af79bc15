"""Ranked lexical search: the best documents of a collection for each item of a query set.

A document's score is the sum, over the item's distinct terms, of the term's weight (rare terms weigh
more) times its impact in the document (how often it occurs there, damped by the document's length).
Both are whole numbers.

Items are taken in tiles. A tile's vocabulary goes to every task, which turns a block of documents
into a dense matrix of impacts and multiplies it by the matrix of the items' weights. The products are
exact: an impact is below 10^6 and a weight below 45,000, so the sum over the ``TERMS`` terms that are
multiplied at once stays below 2^53 in any order. A task keeps the best documents of each item, ties
broken by ``doc_id``; only those are shuffled.

Defined results: a null text, or one without terms, is never found and doesn't count as a document.
Rows that repeat a ``doc_id`` are ranked each. A row without ``doc_id`` counts in the statistics and is
not ranked. Items that share an id are one item with the terms of all; an item without terms finds
nothing. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

TERMS = 4096            # terms multiplied at once
ROWS = 2048             # documents in a block
_BLOCK_BYTES = 8_000_000
TILE_ITEMS = 512        # about how many items, and
TILE_TERMS = 2**19      # about how many of their terms, are handled in one pass over the documents
# lower-cases A-Z and turns every other ASCII character but digits and letters into a space
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of digits, letters and characters beyond ASCII."""
    return text.translate(_PLAIN).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(set(terms(text))) for text in batch["text"].to_pylist()]
        rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(rows, pa.int64())),
                                          pa.array(chain.from_iterable(found), pa.binary())], names=["item_id", "term"])


class _Block:
    """Some documents: their ids, numbers of terms, and how often each term of a vocabulary occurs."""

    def __init__(self, ids: list[int | None], texts: list[bytes], vocabulary: dict[bytes, int]):
        split = [terms(text) for text in texts]
        self.ids = ids
        self.lengths = [len(s) for s in split]
        numbers = np.fromiter(map(vocabulary.get, chain.from_iterable(split), repeat(-1)), np.int64, sum(self.lengths))
        places = np.repeat(np.arange(len(ids)), self.lengths) * len(vocabulary) + numbers
        found, self.times = np.unique(places[numbers >= 0], return_counts=True)
        self.rows, self.terms = np.divmod(found, max(1, len(vocabulary)))


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[_Block]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if len(ids) == ROWS or ids and size + len(text) > _BLOCK_BYTES:
                yield _Block(ids, texts, vocabulary)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
        if ids:
            yield _Block(ids, texts, vocabulary)


def _statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """The documents with a term, all their terms, and in how many documents each vocabulary term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary) + 2, np.int64)
        for block in _blocks(batches, vocabulary):
            sums[:-2] += np.bincount(block.terms, minlength=len(vocabulary))
            sums[-2:] += np.count_nonzero(block.lengths), sum(block.lengths)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int64()), pa.array(sums)], names=["place", "n"])

    found = texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(len(vocabulary) + 2, np.int64)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return int(sums[-2]), int(sums[-1]), sums[:-2]


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by score, equal scores by document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[keep], doc[keep], score[keep]


def _ranked_tile(texts: DataFrame, tile: pa.Table, item_type: T.DataType, top: int) -> DataFrame:
    """item_id, doc_id, score: each task's best documents for the items of one tile (item_id, term)."""
    coded = tile["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    items, item_of = coded.dictionary, coded.indices.to_numpy()
    words = tile["term"].combine_chunks().dictionary_encode()
    vocabulary = {w: i for i, w in enumerate(words.dictionary.to_pylist())}
    n_docs, n_terms, doc_counts = _statistics(texts, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in doc_counts], np.int64)
    order = np.argsort(words.indices.to_numpy(), kind="stable")
    term_of, item_of = words.indices.to_numpy()[order], item_of[order]

    def scores(block: _Block) -> np.ndarray:
        """A row for each document of the block, a column for each item."""
        damping = np.array([10 + 90 * n * n_docs // max(1, n_terms) for n in block.lengths], np.int64)
        impacts = 1_000_000_000 * block.times // (1000 * block.times + 8 * damping[block.rows])
        present, column = np.unique(block.terms, return_inverse=True)
        total = np.zeros((len(block.ids), len(items)), np.int64)
        for start in range(0, len(present), TERMS):
            some = present[start:start + TERMS]
            left, right = np.zeros((len(block.ids), len(some))), np.zeros((len(some), len(items)))
            inside = (column >= start) & (column < start + len(some))
            left[block.rows[inside], column[inside] - start] = impacts[inside]
            at = np.searchsorted(some, term_of)
            used = some[np.minimum(at, len(some) - 1)] == term_of
            right[at[used], item_of[used]] = weights[term_of[used]]
            total += (left @ right).astype(np.int64)
        return total

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.empty(0, np.int64),) * 3
        for block in _blocks(batches, vocabulary):
            named = np.array([i is not None for i in block.ids])
            found = scores(block)[named]
            ids = np.array([i for i in block.ids if i is not None], np.int64)
            lowest = np.partition(found, -top, axis=0)[-top] if len(ids) > top else np.zeros(len(items), np.int64)
            row, item = np.nonzero(found >= np.maximum(lowest, 1))      # with all that tie for the last place
            best = _best(*(np.concatenate(pair) for pair in zip(best, (item, ids[row], found[row, item]))), top)
        yield pa.RecordBatch.from_arrays([items.take(pa.array(best[0])), pa.array(best[1]), pa.array(best[2])],
                                         names=["item_id", "doc_id", "score"])

    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("doc_id", T.LongType()),
                           T.StructField("score", T.LongType())])
    return texts.mapInArrow(rank, schema)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents (doc_id, text) of each item (item_id, text)."""
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    item_type = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", item_type), T.StructField("term", T.BinaryType())])
    asked = stage_table(items.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
                        .mapInArrow(_item_terms, schema).distinct(), "item-terms")
    n_items, n_terms = asked.select("item_id").distinct().count(), asked.count()
    tiles = max(1, -(-n_items // TILE_ITEMS), -(-n_terms // TILE_TERMS))
    found = None
    for tile in range(tiles):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(tiles)) == tile).toArrow()
        ranked = _ranked_tile(texts, rows, item_type, top)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents_of_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of the folder for each of its benchmark items."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
