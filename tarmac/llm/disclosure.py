"""Personal data in texts, and the terms that give it away.

Four kinds are found by pattern: e-mail addresses, IP addresses, payment cards and phone
numbers. Other words of a document may reveal them as well. How strongly they do is estimated from
co-occurrence over the whole corpus: with N documents, an entity e in df(e) of them, a term t
in df(t) and both together in c, the term discloses the share

    log(N * c / (df(t) * df(e))) / log(N / df(e))

of the information that naming e would carry: 1 if t occurs only with e, about 0 if t is
independent of it. Every occurrence of a term from ``threshold`` on, in any document, becomes a span
of kind ``term``. The entity must stand in at least ``min_contexts`` different surroundings in the
documents with the term, as copies of one text prove nothing.

Positions count code points from 0, end exclusive. Defined results: a null text is empty and
has no spans. Rows that repeat a ``doc_id`` are each searched by their own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

# Possessive repeats give the same matches as greedy ones here, in linear time and without
# recursion. An address can only begin where its run of name characters begins.
_NAME = r"A-Za-z0-9._%+\-"
EMAIL = rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
WORD = r"[\p{L}\p{N}]++"
_SPANS = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """The matches of ``pattern`` that ``keep`` accepts, from left to right, as (start, end, value)."""
    pieces = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def walk(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        longer = F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))))
        return F.struct(end.alias("at"), F.when(keep(piece["value"]), longer).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()),
                       F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
                       walk, lambda seen: seen["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    padded, total = F.lpad(digits, 20, "0"), F.lit(0)
    for i in range(1, 21):
        digit = F.substring(padded, i, 1).cast("int")
        total = total + (digit if i % 2 == 0 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.char_length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)


def personal_spans(text: Column) -> Column:
    """Spans (start, rank, end, value) of the four kinds, ordered by start and then kind."""
    has_digit = text.rlike("[0-9]")
    found = [
        (F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        (has_digit, IP, _is_ip),
        (has_digit, CARD, _is_card),
        (F.contains(text, F.lit("+")), PHONE, lambda v: F.char_length(_digits(v)).between(9, 15)),
    ]
    return F.array_sort(F.concat(*(_of_kind(text, rank, *kind) for rank, kind in enumerate(found))))


def _of_kind(text: Column, rank: int, hint: Column, pattern: str, valid: Callable[[Column], Column]) -> Column:
    """The valid matches of one kind; ``hint`` says cheaply whether a text can have any."""
    matches = F.when(hint, match_spans(text, pattern)).otherwise(F.array().cast(_SPANS))
    return F.transform(F.filter(matches, lambda s: valid(s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["value"].alias("value")))


def _term_hashes(text: Column) -> Column:
    return F.transform(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), lambda word: F.xxhash64(word))


def _outside(text: Column, spans: Column) -> Column:
    """``text`` with a blank in place of each of ``spans``."""
    def step(done: Column, s: Column) -> Column:
        gap = text.substr(done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["pieces"], F.array(gap)).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    return F.aggregate(spans, start, step, lambda done: F.concat_ws(
        " ", F.array_join(done["pieces"], " "), text.substr(done["at"] + 1, F.char_length(text))))


def find_spans(docs: DataFrame, reach: int = 80, threshold: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """doc_id, text_hash, ``base`` (pattern spans) and ``terms`` (start, end of revealing words).

    The ``reach`` characters on both sides of a mention are its surroundings; see the module's
    description for ``threshold`` and ``min_contexts``.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", "text").alias("row"),
                        F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")

    def mention(s: Column) -> Column:
        low = F.greatest(s["start"] - reach, F.lit(0))
        around = F.concat(text.substr(low + 1, s["start"] - low), F.lit(" "), text.substr(s["end"] + 1, F.lit(reach)))
        return F.struct(F.xxhash64(s["rank"], F.lower(s["value"])).alias("entity"), F.xxhash64(around).alias("context"),
                        _term_hashes(around).alias("around"))

    found = stage_table(texts.withColumn("base", personal_spans(text))
                        .select("doc_id", "text_hash", "row", "base", F.transform("base", mention).alias("mentions")), "personal-spans")
    n_docs = found.count()
    mentions = found.select("row", F.inline("mentions")).dropDuplicates(["row", "entity", "context"])
    entities = stage_table(mentions.groupBy("entity", "row").agg(F.lit(1).alias("one")).groupBy("entity").agg(F.count("*").alias("n_entity"))
                           .join(mentions.select("entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("n")), "entity")
                           .where(F.col("n") >= min_contexts).select("entity", "n_entity"), "repeated-entities")
    judged = stage_table(mentions.join(entities.select("entity"), "entity", "left_semi"), "judged-mentions")
    near = (texts.join(judged.select("row").distinct(), "row", "left_semi").join(found.select("row", "base").dropDuplicates(["row"]), "row")
            .select("row", F.explode(_term_hashes(_outside(text, F.col("base")))).alias("term")).distinct())
    # a document proves once what all its words have to do with an entity, and each mention what the words around it have
    whole = judged.groupBy("row", "entity").agg(F.min("context").alias("context"))
    closer = judged.select("row", "entity", "context", F.explode("around").alias("term")).join(near, ["row", "term"])
    together = (near.join(whole, "row").select("entity", "term", "context", F.lit(1).alias("one"))
                .unionByName(closer.select("entity", "term", "context", F.lit(0).alias("one")))
                .groupBy("entity", "term", "context").agg(F.sum("one").alias("n"))
                .groupBy("entity", "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_contexts"))
                .where(F.col("n_contexts") >= min_contexts))
    terms = texts.select(F.explode(_term_hashes(text)).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    both = F.least("n_both", "n_entity", "n_term")
    carried = F.log(n_docs / F.col("n_entity"))
    share = F.log(n_docs * both / (F.col("n_term") * F.col("n_entity"))) / carried
    revealing = stage_table(together.join(entities, "entity").join(terms, "term")
                            .where((carried > 0) & (share >= threshold) & (F.col("term") != F.xxhash64(F.lit("")))).select("term").distinct(), "revealing-terms")
    held = (texts.select("row", F.explode(_term_hashes(text)).alias("term")).join(revealing, "term")
            .groupBy("row").agg(F.collect_set("term").alias("held")))
    words = match_spans(text, WORD, lambda value: F.array_contains("held", F.xxhash64(F.lower(value))))
    hits = (texts.join(held, "row").select("row", words.alias("words")).dropDuplicates(["row"]))
    free = F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    spans = F.transform(free, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end")))
    return (found.join(hits, "row", "left")
            .select("doc_id", "text_hash", "base", F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>")).alias("terms")))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with every span of ``spans`` replaced by its kind, as ``clean_text``.

    A span that overlaps an earlier one is covered by the earlier one's replacement.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    labels = F.array(*map(F.lit, (*KINDS, "term")))
    every = F.array_sort(F.concat(
        F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(4).alias("rank")))))

    def cover(done: Column, s: Column) -> Column:
        gap = F.col("text").substr(done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), F.get(labels, s["rank"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.concat(done["pieces"], F.array(gap, label)).alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    clean = F.aggregate("spans", start, cover, lambda done: F.concat(
        F.array_join(done["pieces"], ""), F.col("text").substr(done["at"] + 1, F.char_length("text"))))
    return (rows.join(spans.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"], "left")
            .withColumn("spans", every).select("doc_id", "text", F.coalesce(clean, "text").alias("clean_text")))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind, the digest of the pattern spans and all spans of every document."""
    found = find_spans(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    show = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    joined = F.array_join(F.transform("base", lambda s: show(F.get(kinds, s["rank"]), s)), ",")
    every = F.array_sort(F.concat(
        F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), show(F.get(kinds, s["rank"]), s).alias("shown"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), F.lit(4).alias("rank"), show(F.lit("term"), s).alias("shown")))))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined.cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform(every, lambda s: s["shown"]), ",").alias("spans"),
                        F.size("terms").cast("long").alias("n_term"))
