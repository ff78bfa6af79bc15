"""Telemetry payload codec: strict JSON decoding with a corruption reason, and encoding.

Decoding runs entirely in the JVM: the payload is parsed as the first of two array elements,
the second of which holds a hash of the payload. Truncated, trailing or several values never
leave exactly those two elements. The fields are read as variants, which accept the bare tokens
NaN/Infinity/-Infinity and keep every JSON type, so that a number sent as text can be told
apart from a number. Other keys are skipped, whatever they hold; of a repeated key the last counts.

Most payloads hold only the reading fields, as plain texts and short numbers. One pattern tells that,
and their fields are then read by type, without variants, in about a third of the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six reading fields, in wire order, and the JSON type each must have.
READING_FIELDS = ("equipment_id", "equipment_type", "timestamp",
                  "engine_hours", "temperature_c", "fault_code")
TEXT_FIELDS = ("equipment_id", "equipment_type", "timestamp", "fault_code")
NUMBER_FIELDS = ("engine_hours", "temperature_c")

# Corruption reasons, in the order they are tested.
NOT_UTF8, NOT_JSON, NOT_OBJECT, WRONG_TYPE = "not_utf8", "not_json", "not_object", "wrong_type"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
                 "allowNumericLeadingZeros": "false", "allowNonNumericNumbers": "true"}
_PLAIN_TEXT, _PLAIN_NUMBER = r'(?:"[ !#-\[\]-~]*+"|null)', r"(?:-?+(?:0|[1-9][0-9]{0,6}+)(?:\.[0-9]{1,8}+)?+|null)"
_PLAIN_FIELD = (rf'"(?:(?:{"|".join(TEXT_FIELDS)})": ?+{_PLAIN_TEXT}|(?:{"|".join(NUMBER_FIELDS)})": ?+{_PLAIN_NUMBER})')
_PLAIN_READING = rf"^\{{{_PLAIN_FIELD}(?:, ?+{_PLAIN_FIELD})*+\}}\z"
_PLAIN_SCHEMA = ", ".join(f"{f} {'string' if f in TEXT_FIELDS else 'double'}" for f in READING_FIELDS)
_MARKED_OBJECTS = f"array<struct<_mark bigint, {', '.join(f'{f} variant' for f in READING_FIELDS)}>>"


def _is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def with_decoded_payload(df: DataFrame, payload: str = "payload", prefix: str = "") -> DataFrame:
    """Add the six reading fields, ``reason`` and ``payload_keys`` decoded from ``payload``.

    ``reason`` is null for a good payload, else the first of ``not_utf8``, ``not_json``,
    ``not_object`` and ``wrong_type`` that applies; the six fields are null when it is set.
    ``payload_keys`` holds the top-level key names whenever the payload is a JSON object
    (wrong value types included), for schema and drift checks.

    The work is split over successive projections so the parse runs once per row: Catalyst
    does not merge a projection whose non-cheap output is used more than once above it. The
    key names take a parse of their own, which is planned only where they are used.
    """
    base = df.columns
    text = F.col(payload).cast("string")
    s = df.select(*base, text.alias("_text"), F.coalesce(text.rlike(_PLAIN_READING), F.lit(False)).alias("_plain"))
    s = s.select(*base, "_text", "_plain", F.when(~F.col("_plain"), F.col("_text")).alias("_other"),
                 F.from_json(F.when(F.col("_plain"), F.col("_text")), _PLAIN_SCHEMA, _JSON_OPTIONS).alias("_read"))
    kept = [*base, "_text", "_plain", "_read", "_other"]
    s = s.select(*kept, F.xxhash64("_other").alias("_mark"))
    s = s.select(*kept, "_mark", F.from_json(
        F.concat(F.lit("["), F.col("_other"), F.lit(',{"_mark":'), F.col("_mark").cast("string"), F.lit("}]")),
        _MARKED_OBJECTS, _JSON_OPTIONS).alias("_arr"))
    s = s.select(*kept, "_mark", F.when(
        (F.size("_arr") == 2) & (F.col("_arr")[1]["_mark"] == F.col("_mark")), F.col("_arr")[0]).alias("_obj"))
    # What is no object may still be JSON; texts keep it whatever it holds.
    whole = F.from_json(F.concat(F.lit("["), F.col("_other"), F.lit(","), F.col("_mark").cast("string"), F.lit("]")),
                        "array<string>", _JSON_OPTIONS)
    is_json = F.coalesce((F.size(whole) == 2) & (F.try_element_at(whole, F.lit(2)) == F.col("_mark").cast("string")),
                         F.lit(False))
    bad_type = F.lit(False)
    for f in READING_FIELDS:
        t = F.schema_of_variant(F.col("_obj")[f])
        want = (t == "STRING") if f in TEXT_FIELDS else _is_number_type(t)
        bad_type = bad_type | ~(t.isNull() | (t == "VOID") | want)
    reason = F.when(~F.col("_plain"), F.when(~F.coalesce(F.is_valid_utf8("_other"), F.lit(True)), F.lit(NOT_UTF8))
                    .when(F.col("_obj").isNotNull(), F.when(bad_type, F.lit(WRONG_TYPE)))
                    .when(is_json, F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)))
    s = s.select(*base, "_text", "_plain", "_read", "_obj", reason.alias(f"{prefix}reason"))
    good = F.col(f"{prefix}reason").isNull()
    fields = []
    for f in READING_FIELDS:
        if f in TEXT_FIELDS:
            value = F.try_variant_get(F.col("_obj")[f], "$", "string")
        else:
            # A variant keeps -0.0 as a decimal zero; zeros are read again as a double to keep
            # the sign.
            value = F.try_variant_get(F.col("_obj")[f], "$", "double")
            signed = F.from_json("_text", f"`{f}` double", _JSON_OPTIONS).getField(f)
            value = F.when(value == 0, signed).otherwise(value)
        fields.append(F.when(F.col("_plain"), F.col("_read")[f]).when(good, value).alias(f"{prefix}{f}"))
    # A one-row generator fences the decoded columns: filters on them stay above it instead
    # of being pushed down and inlined (the parse repeated) into one large predicate, while
    # filters on the input columns still reach the scan.
    decoded = F.struct(*fields, F.col(f"{prefix}reason"))
    keys = F.array_distinct(F.when(F.col("_plain"), F.regexp_extract_all("_text", F.lit('"([a-z_]++)":'), F.lit(1)))
                            .otherwise(F.map_keys(F.from_json("_text", "map<string,string>", _JSON_OPTIONS))))
    return (s.select(*base, "_text", "_plain", F.inline(F.array(decoded)))
            .withColumn(f"{prefix}payload_keys", F.when(good | (F.col(f"{prefix}reason") == WRONG_TYPE), keys))
            .drop("_text", "_plain"))


def number_under(text: Column, key: str) -> Column:
    """The number (NaN and infinities included) that a JSON object holds under a top-level key, as a
    double; null for an absent key and for any other type."""
    value = F.from_json(text, f"`{key}` variant", _JSON_OPTIONS).getField(key)
    return F.when(_is_number_type(F.schema_of_variant(value)), F.try_variant_get(value, "$", "double"))


def text_under(text: Column, key: str) -> Column:
    """The text that a JSON object holds under a top-level key; null for an absent key and for any other type."""
    value = F.from_json(text, f"`{key}` variant", _JSON_OPTIONS).getField(key)
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def encode_reading(*cols: Column | str) -> Column:
    """Encode the six reading fields as compact JSON with fixed key order and explicit nulls.

    NaN and the infinities are written as bare JSON tokens, matching what the decoder accepts.
    """
    names = READING_FIELDS
    exprs = [F.col(c) if isinstance(c, str) else c for c in (cols or names)]
    js = F.to_json(F.struct(*[e.alias(n) for e, n in zip(exprs, names)]),
                   {"ignoreNullFields": "false"})
    for f in NUMBER_FIELDS:
        js = F.regexp_replace(js, f'"{f}":"(NaN|Infinity|-Infinity)"', f'"{f}":$1')
    return js
