"""Collocations: phrases of two or three words that occur together more often than their parts do.

A phrase that occurs ``a`` times is cut into a first and a last part, which occur ``l`` and ``r``
times; its score is a*a / (l*r) in millionths, at the cut where that is lowest. A phrase gives way to
a longer one that accounts for at least ``cover`` per cent of its occurrences.

Phrases grow by best-first branch and bound. Words and pairs are counted first. As a phrase never
occurs more often than its parts, no triple scores above pair / first word or pair / last word. Only
triples whose two bounds reach the language's threshold are counted, and those around a pair that
reaches it itself, as they may replace it. The threshold is the score of a pair further down the
list. If the triples leave too few phrases above it, it is lowered and the triples are counted
again, until the last reported phrase and its ties are settled or nothing is left to grow.

Phrases are counted by the 64-bit hashes of their words; only those that may be reported get their
text back. The pairs to grow reach every task as a table of ``SLOTS`` bytes, whatever their number.
Pairs that share a slot only cause triples to be counted that cannot win.

Defined results: a null language is ``und``. A null or empty text has no words. Rows that repeat a
``doc_id`` count once each. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

SLOTS = 2**24
_BEGINS, _ENDS, _CONTENDS = 1, 2, 4     # a pair may begin a winning triple, end one, or win itself
_CHUNK = 2_000_000                      # bytes of text that a task splits into words at once
# lower-cases A-Z, turns the characters that end a piece into a full stop and other blanks into a space
_PLAIN = bytes(ord(".") if c in b".,;:!?\n\x0b\x0c\r" else ord(" ") if c == 9 else c + 32 if 65 <= c <= 90 else c
               for c in range(256))


class _Numbered(dict):
    """Numbers each new word when it is first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of one language, a bounded number of bytes at once."""
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            chunk, size = [], 0
            for text in texts:
                if chunk and size + len(text) > _CHUNK:
                    yield lang, chunk
                    chunk, size = [], 0
                chunk.append(text)
                size += len(text)
            yield lang, chunk


def _counter(flags: np.ndarray | None):
    """Counts words and pairs or, with the flags of pairs, the triples that these allow."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _chunks(batches):
            numbers = _Numbered({b".": 0})
            tokens = b"\n".join(texts).translate(_PLAIN).replace(b".", b" . ").split()
            ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
            del tokens
            words = list(numbers)
            hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
            inside = (ids[:-1] > 0) & (ids[1:] > 0)
            pairs = ids[:-1] * len(words) + ids[1:]
            if flags is None:
                yield _counts(lang, np.bincount(ids, minlength=len(words))[1:], [hashes[1:]], words[1:])
                found, n = np.unique(pairs[inside], return_counts=True)
                yield _counts(lang, n, [hashes[i] for i in np.divmod(found, len(words))])
            else:
                flagged = np.where(inside, flags[_slot(hashes[ids[:-1]], hashes[ids[1:]])], 0)
                first, last = flagged[:-1], flagged[1:]
                at = np.flatnonzero(inside[:-1] & inside[1:] & (
                    ((first & _BEGINS) > 0) & ((last & _ENDS) > 0) | (((first | last) & _CONTENDS) > 0)))
                begins, pair = np.unique(pairs[at], return_inverse=True)
                found, n = np.unique(pair * len(words) + ids[at + 2], return_counts=True)
                pair, last = np.divmod(found, len(words))
                yield _counts(lang, n, [hashes[i] for i in (*np.divmod(begins[pair], len(words)), last)])

    return count


def _counts(lang: str, n: np.ndarray, hashes: list[np.ndarray], words: list[bytes] | None = None) -> pa.RecordBatch:
    """Phrases of up to three words, given by their hashes; single words also have their text."""
    missing = pa.nulls(len(n), pa.int64())
    columns = [*map(pa.array, hashes), missing, missing][:3]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(n), pa.string()), pa.array(words or [None] * len(n), pa.binary()), *columns, pa.array(n)],
        names=["lang", "word", "one", "two", "three", "n"])


def _slot(one, two):
    """The place of a pair in the table of flags, from the hashes of its two words."""
    low = 2**32 - 1
    if isinstance(one, Column):
        return (one.bitwiseAND(F.lit(low)) * 31 + two.bitwiseAND(F.lit(low))) % SLOTS
    return ((one & low) * 31 + (two & low)) % SLOTS


def _counted(texts: DataFrame, flags: np.ndarray | None) -> DataFrame:
    """lang, word, one, two, three, n of all phrases that ``_counter`` finds."""
    return (texts.mapInArrow(_counter(flags), "lang string, word binary, one long, two long, three long, n long")
            .groupBy("lang", "word", "one", "two", "three").agg(F.sum("n").alias("n")))


def millionths(a: str, l: str, r: str) -> Column:
    """floor(1000000 * a * a / (l * r)), exact for counts of up to 15 digits."""
    a, l, r = (f"cast({c} as decimal(15, 0))" for c in (a, l, r))
    return F.expr(f"cast(cast(1000000 as decimal(7, 0)) * {a} * {a} div ({l} * {r}) as long)")


def _with_count(phrases: DataFrame, counts: DataFrame, name: str, **part: str) -> DataFrame:
    """``phrases`` with the count of one of their parts, whose words are in the columns that ``part`` names."""
    counts = counts.select("lang", *[F.col(word).alias(column) for word, column in part.items()], F.col("n").alias(name))
    return phrases.join(counts, ["lang", *part.values()])


def _flags(pairs: DataFrame, thresholds: DataFrame) -> np.ndarray:
    """The flags of all pairs by slot. At most SLOTS rows reach the driver."""
    reach = [F.when(F.col(c) >= F.col("threshold"), bit).otherwise(0)
             for c, bit in (("begins", _BEGINS), ("ends", _ENDS), ("score", _CONTENDS))]
    rows = (pairs.join(thresholds, "lang").select(_slot(F.col("one"), F.col("two")).cast("int").alias("slot"),
                                                  (reach[0] + reach[1] + reach[2]).cast("tinyint").alias("flags"))
            .where("flags > 0").groupBy("slot").agg(F.bit_or("flags").alias("flags")).toArrow())
    flags = np.zeros(SLOTS, np.uint8)
    flags[rows["slot"].to_numpy()] = rows["flags"].to_numpy()
    return flags


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, cover: int = 50) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by score, count and text.

    Only phrases found at least ``least`` times count. Columns: lang, rank, phrase, a, l, r, n (all
    words of the language) and score.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = stage_table(_counted(texts, None).where((F.col("n") >= least) | F.col("two").isNull()), "phrase-counts")
    words = counts.where(f"two is null and n >= {least}")
    pairs = counts.where("two is not null").select("lang", "one", "two", F.col("n").alias("a"))
    pairs = stage_table(
        _with_count(_with_count(pairs, words, "l", one="one"), words, "r", one="two")
        .select("*", millionths("a", "l", "r").alias("score"), F.expr("1000000 * a div l").alias("begins"),
                F.expr("1000000 * a div r").alias("ends")), "pairs")

    depth = top
    while True:
        depth *= 2
        nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        thresholds = stage_table(
            pairs.withColumn("nth", nth).where(F.col("nth") <= depth).groupBy("lang")
            .agg(F.when(F.count("*") == depth, F.min("score")).otherwise(0).alias("threshold")), "thresholds")
        triples = _scored_triples(_counted(texts, _flags(pairs, thresholds)).where(F.col("n") >= least), words, pairs)
        left = stage_table(_not_covered(pairs, triples, cover).unionByName(triples)
                           .join(thresholds, "lang").where("score >= threshold"), "phrases-left")
        open_ = (thresholds.where("threshold > 0").join(left.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left")
                 .where(F.coalesce("n", F.lit(0)) < top))
        if open_.isEmpty():
            break
    for place in ("one", "two", "three"):
        text = words.select("lang", F.col("one").alias(place), F.col("word").cast("string").alias(f"word_{place}"))
        left = left.join(text, ["lang", place], "left" if place == "three" else "inner")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("two is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return (left.withColumn("phrase", F.concat_ws(" ", "word_one", "word_two", "word_three"))
            .withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _scored_triples(found: DataFrame, words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Triples with the parts at the cut that scores lowest, the first of equal ones."""
    pairs = pairs.withColumnRenamed("a", "n")
    triples = found.select("lang", "one", "two", "three", F.col("n").alias("a"))
    triples = _with_count(_with_count(triples, words, "l1", one="one"), pairs, "r1", one="two", two="three")
    triples = _with_count(_with_count(triples, pairs, "l2", one="one", two="two"), words, "r2", one="three")
    cuts = triples.withColumns({"score_1": millionths("a", "l1", "r1"), "score_2": millionths("a", "l2", "r2")})
    early = F.col("score_1") <= F.col("score_2")
    return stage_table(cuts.select("lang", "one", "two", "three", "a", F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
                                   F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"),
                                   F.least("score_1", "score_2").alias("score")), "triples")


def _not_covered(pairs: DataFrame, triples: DataFrame, cover: int) -> DataFrame:
    """Pairs without a triple around them that accounts for ``cover`` per cent of their occurrences."""
    around = (triples.select("lang", "one", "two", "a").unionByName(
        triples.select("lang", F.col("two").alias("one"), F.col("three").alias("two"), "a"))
        .groupBy("lang", "one", "two").agg(F.max("a").alias("longer")))
    return (pairs.join(around, ["lang", "one", "two"], "left").where(F.expr(f"longer is null or 100 * longer < {cover} * a"))
            .select("lang", "one", "two", F.lit(None).cast("long").alias("three"), "a", "l", "r", "score"))


def collocations_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the folder's documents."""
    return collocations(read_table(spark, data_dir, "documents"))
