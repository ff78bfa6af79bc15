"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are reduced to templates: a number, a name and a unit after a number become typed slots,
everything else is lower-cased. A capitalised word that begins a sentence may be a name or not. It is
compared both ways, and counts as a name if some text has it capitalised inside a sentence. Every window of ``width`` template words of
the documents is hashed and joined with the windows of the benchmark. Where a matched window has
slots, the values on both sides must correspond one to one throughout an occurrence of the item, as
they do when a question was only given new parameters. Other occurrences in the same document, and
wording that an item repeats, do not matter to it.

A document holds an item when ``enough`` windows of one occurrence match, or half of them for a short item. Defined
results: null and empty texts hold nothing; an item of fewer words than ``width`` is one window of its own length;
repeated rows of a document or item count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

_WORD = r"\p{L}\p{N}"
UNITS = "mm|cm|m|km|g|kg|t|ml|l|s|min|h|kmh|mph|ft|lb|oz|usd|eur|dollars|euros|percent|years|days|hours|minutes"
NUMBER, NAME, UNIT = "\x01", "\x02", "\x03"
_CAPITAL = "\x04"       # stands before a capitalised word that may begin a sentence
# These patterns look back only after their first character fits, which is much faster.
_INNER_NAME = rf"\p{{Lu}}(?<=[\p{{Ll}},;] .)\p{{Ll}}*+(?![{_WORD}])"


def raw_words(text: Column) -> Column:
    """The words of a text; word by word in step with ``template_words``."""
    return F.array_remove(F.split(_plain(text), f"[^{_WORD}]+"), "")


def template_words(text: Column) -> Column:
    """The words of a text, lower-cased, with slots for numbers, names and units.

    Other capitalised words keep a mark, as they are names or just begin a sentence.
    """
    names = F.regexp_replace(_plain(text), _INNER_NAME, NAME)
    marked = F.regexp_replace(names, rf"(\p{{Lu}}(?<![{_WORD}].)\p{{Ll}}*+)(?![{_WORD}])", _CAPITAL + "$1")
    numbers = F.regexp_replace(marked, rf"\p{{N}}(?<![{_WORD}].)\p{{N}}*+(?!\p{{L}})", NUMBER)
    units = F.regexp_replace(F.lower(numbers), rf"({NUMBER} ?){_CAPITAL}?(?:{UNITS})(?![{_WORD}])", "$1" + UNIT)
    return F.array_remove(F.split(units, f"[^{_WORD}{NUMBER}-{_CAPITAL}]+"), "")


def _plain(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT + _CAPITAL, "    ")


def _windows(words: str, width: int) -> Column:
    """Hash of each window of the array column ``words``, in order."""
    n = F.size(words) - width + 1
    starts = F.when(n > 0, F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))


def _with_windows(texts: DataFrame, key: str, row: str, width: int) -> DataFrame:
    """The windows of each text: ``plain`` in order, and each with its place under two hashes.

    One hash takes marked words as they are, the other as names. ``row`` tells texts apart that share
    a key.
    """
    marked = lambda word: F.startswith(word, F.lit(_CAPITAL))
    return (texts.select(key, _row_hash(key).alias(row), template_words(F.col("text")).alias("words"))
            .select(key, row, F.transform("words", lambda w: F.xxhash64(F.ltrim(w, F.lit(_CAPITAL)))).alias("plain"),
                    F.transform("words", lambda w: F.xxhash64(F.when(marked(w), NAME).otherwise(w))).alias("named"))
            .select(key, row, _windows("plain", width).alias("plain"), _windows("named", width).alias("named"))
            .select(key, row, "plain", F.size("plain").alias("n"), F.posexplode(F.concat("plain", "named")).alias("at", "compared"))
            .withColumn("at", F.col("at") % F.col("n")).drop("n"))


def _row_hash(key: str) -> Column:
    return F.xxhash64(key, "text")


def contained_items(docs: DataFrame, benchmark: DataFrame, width: int = 8, enough: int = 6) -> DataFrame:
    """doc_id, item_id, n_windows (of the item) and n_matched for every item held by a document."""
    counted = benchmark.withColumn("_words", F.size(template_words(F.col("text"))))
    found = _contained_items(docs, counted.where(F.col("_words") >= width).drop("_words"), width, enough)
    for row in counted.where(F.col("_words").between(1, width - 1)).select("_words").distinct().orderBy("_words").collect():
        short = counted.where(F.col("_words") == row[0]).drop("_words")
        found = found.unionByName(_contained_items(docs, short, row[0], enough))
    return found


def _contained_items(docs: DataFrame, benchmark: DataFrame, width: int, enough: int) -> DataFrame:
    items = stage_table(_with_windows(benchmark, "item_id", "item", width)
                        .select("item_id", "item", F.col("at").alias("item_at"), F.get("plain", "at").alias("window"), "compared")
                        .distinct(), "benchmark-windows")
    sizes = (items.groupBy("item_id").agg(F.count_distinct("window").alias("n_windows"))
             .withColumn("needed", F.least(F.lit(enough), F.ceil(F.col("n_windows") / 2))))
    hits = stage_table(_with_windows(docs, "doc_id", "doc", width).drop("plain").join(items, "compared"), "benchmark-hits")
    likely = stage_table(hits.groupBy("doc", "item", "item_id", "window").agg(F.lit(1).alias("one"))
              .groupBy("doc", "item", "item_id").agg(F.count("*").alias("n")).join(sizes, "item_id")
              .where("n >= needed").select("doc", "item"), "benchmark-likely")
    valued = stage_table(_with_values(hits, likely, docs, benchmark, width), "benchmark-values")
    found = (_between_names(valued, docs, benchmark)
             .withColumn("occurrence", F.explode(_occurrences(F.col("at") - F.col("item_at"), width)))
             .groupBy("doc_id", "item_id", "doc", "item", "occurrence")
             .agg(F.size(F.collect_set("window")).alias("n_matched"),
                  F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")))
    one_to_one = lambda side: F.size(F.array_distinct(f"values.{side}")) == F.size("values")
    return (found.where(one_to_one("asked") & one_to_one("found")).join(sizes, "item_id").where("n_matched >= needed")
            .groupBy("doc_id", "item_id").agg(F.max("n_windows").alias("n_windows"), F.max("n_matched").cast("long").alias("n_matched")))


def _occurrences(shift: Column, width: int) -> Column:
    """The places where an item may stand whose words are moved by ``shift`` in the document.

    An unchanged copy moves all words equally. Added or missing words change the shift on the way, so
    that overlapping ranges of shifts, and the whole document, are places as well.
    """
    place = lambda reach, at: F.struct(F.lit(reach).alias("reach"), at.cast("long").alias("at"))
    near = [place(reach, F.floor(shift * 2 / reach) + i) for reach in (2 * width, 16 * width) for i in (0, 1)]
    return F.array(place(1, shift), *near, place(0, F.lit(0)))


def _with_values(hits: DataFrame, likely: DataFrame, docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """The ``likely`` ones of ``hits`` with ``values``: what the item and the document have in each slot of the window.

    ``replaced`` lists the words that stand for each other as names.
    """
    slot = lambda word: word.isin(NUMBER, NAME, UNIT) | F.startswith(word, F.lit(_CAPITAL))
    asked = benchmark.select(_row_hash("item_id").alias("item"), raw_words(F.col("text")).alias("item_words"),
                             template_words(F.col("text")).alias("template")).dropDuplicates(["item"])
    given = (docs.select(_row_hash("doc_id").alias("doc"), "text").join(likely.select("doc").distinct(), "doc", "left_semi")
             .select("doc", raw_words(F.col("text")).alias("doc_words")))
    places = F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: slot(F.get("template", F.col("item_at") + i)))
    value = lambda words, at, i: F.lower(F.get(words, F.col(at) + i))
    return (hits.join(likely, ["doc", "item"], "left_semi").join(asked, "item").join(given, "doc")
            .withColumn("slots", F.transform(places, lambda i: F.struct(
                value("item_words", "item_at", i).alias("asked"), value("doc_words", "at", i).alias("found"),
                (~F.get("template", F.col("item_at") + i).isin(NUMBER, UNIT)).alias("named"))))
            .withColumn("values", F.transform("slots", lambda s: F.struct(s["asked"].alias("asked"), s["found"].alias("found"))))
            .withColumn("replaced", F.flatten(F.transform(F.filter("slots", lambda s: s["named"] & (s["asked"] != s["found"])),
                                                          lambda s: F.array(s["asked"], s["found"]))))
            .drop("item_words", "template", "doc_words", "slots"))


def _between_names(hits: DataFrame, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``hits`` without those that take a word for a name which no text has inside a sentence."""
    replaced = hits.select("doc", "item", "at", "item_at", F.explode("replaced").alias("word"))
    inner = lambda texts: texts.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(_INNER_NAME), F.lit(0)))).alias("name"))
    names = inner(docs).unionByName(inner(benchmark)).select(F.lower("name").alias("word")).distinct()
    return hits.join(replaced.join(names, "word", "left_anti"), ["doc", "item", "at", "item_at"], "left_anti")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it matched."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
