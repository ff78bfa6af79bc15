"""Column functions: unit IDs, event times, the payload codec, keys and codes."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id, is_valid_unit_id
from tarmac.functions.payloads import encode_reading, with_decoded_payload
from tarmac.functions.records import clean_fault_code, event_key, schedule_key
from tarmac.functions.times import parse_event_time, utc_date, wire_time


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


ID_CASES = [("TOW-001", True), ("BELT-999", True), ("GPU-000", True), ("TOW-001\n", True),
            ("TOW-001\n\n", False), ("TOW-001\r", False), ("tow-001", False), ("TOW_001", False),
            ("TOW‐001", False), (" TOW-001", False), ("TOW-001 ", False), ("", False),
            ("TOW-01", False), ("TOW-0001", False), ("XYZ-999", False), ("TOW-١٢٣", False),
            (None, None)]


def test_unit_id_rule(spark):
    got = one_col(spark, [c[0] for c in ID_CASES], is_valid_unit_id)
    assert got == [c[1] for c in ID_CASES]


CANON_CASES = [("TOW-001", "TOW-001"), ("tow_01", "TOW-001"), (" TOW 001\n", "TOW-001"),
               ("TOW001", "TOW-001"), ("Tow-001", "TOW-001"), ("TOW‐7", "TOW-007"),
               ("gpu-0999", "GPU-999"), ("TOW-0000", None), ("TOW-1000", None), ("TOW-12345", None),
               ("XYZ-001", None), ("TOW--001", None), ("", None), (None, None), ("BELT\t042", None), ("\tBELT 042 ", "BELT-042")]


def test_canonical_unit_id(spark):
    got = one_col(spark, [c[0] for c in CANON_CASES], canonical_unit_id)
    assert got == [c[1] for c in CANON_CASES]


def test_parse_event_time_forms(spark):
    same = dt.datetime(2026, 3, 4, 10, 0)
    cases = [("2026-03-04T12:00:00+02:00", same), ("2026-03-04T10:00:00Z", same),
             ("2026-03-04T10:00:00", same), ("2026-03-04T05:30:00-04:30", same),
             ("2026-03-04", dt.datetime(2026, 3, 4)),
             ("2026-03-04T10:00:00.5Z", dt.datetime(2026, 3, 4, 10, 0, 0, 500000)),
             ("2026-03-04T10:00:00.123456+00:00", dt.datetime(2026, 3, 4, 10, 0, 0, 123456)),
             ("03/04/2026 10:11", None), ("2026-02-30T00:00:00", None), ("2026-04-31", None),
             ("2026-03-04T24:00:00", None), ("2026-03-04T10:00:00.1234567Z", None),
             ("2026-03-04 10:00:00", None), ("2026-03-04T10:00Z", None), ("2024", None),
             ("12:30:00", None), ("", None), ("not-a-time", None), ("2026-03-04T10:00:00\n", None),
             (None, None)]
    got = one_col(spark, [c[0] for c in cases], parse_event_time)
    assert got == [c[1] for c in cases]


def test_parse_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-04T10:00:00",), ("2026-03-04",)], "v string")
        got = [r[0] for r in df.select(F.unix_micros(parse_event_time("v"))).collect()]
        days = [r[0] for r in df.select(utc_date(parse_event_time("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1772618400000000, 1772582400000000]
    assert days == [dt.date(2026, 3, 4)] * 2


def test_wire_time_round_trip(spark):
    texts = ["2026-03-04T12:00:00+02:00", "2026-03-04T10:11:12.5Z", "1999-12-31T23:59:59.999999-01:00",
             "2026-03-04", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(
        parse_event_time("v").alias("t"))
    rows = df.select("t", wire_time("t").alias("w"),
                     parse_event_time(wire_time("t")).alias("back")).collect()
    assert rows[0].w == "2026-03-04T10:00:00.000000+00:00"
    assert rows[1].w == "2026-03-04T10:11:12.500000+00:00"
    assert rows[2].w == "2000-01-01T00:59:59.999999+00:00"
    assert rows[3].w == "2026-03-04T00:00:00.000000+00:00"
    assert rows[4].w is None
    assert all(r.t == r.back for r in rows)


# Payloads below are made up for the test, including the deliberately broken ones.
GOOD = (b'{"equipment_id": "TOW-001", "equipment_type": "tow_tractor", '
        b'"timestamp": "2026-03-04T10:00:00Z", "engine_hours": 12, "temperature_c": 78.2, '
        b'"fault_code": null, "firmware": "fw-1", "diag": {"x": [1, 2]}}')
PAYLOAD_CASES = [
    (GOOD, None),
    (b'{"temperature_c": NaN, "engine_hours": -Infinity}', None),
    (b'{"equipment_id": "tow_001\\n", "temp_c": 70}', None),
    (b'{}', None),
    (b'\xff\xfe{"a": 1}', "not_utf8"),
    (b'', "not_json"), (b'   ', "not_json"), (b'{x', "not_json"),
    (b'{"equipment_id": "TOW-', "not_json"), (b"{'equipment_id': 'TOW-001'}", "not_json"),
    (b'{"a": 1} x', "not_json"), (b'{"a": 1},{"b": 2}', "not_json"), (b'{"a": 01}', "not_json"),
    (b'[1]', "not_object"), (b'"text"', "not_object"), (b'null', "not_object"), (b'12', "not_object"),
    (b'{"equipment_id": 5}', "wrong_type"), (b'{"engine_hours": "78.2"}', "wrong_type"),
    (b'{"temperature_c": "hot"}', "wrong_type"), (b'{"fault_code": true}', "wrong_type"),
    (b'{"timestamp": {"s": 1}}', "wrong_type"), (b'{"temperature_c": [1]}', "wrong_type"),
    (None, "not_json"),
]


def test_decode_reasons(spark):
    df = spark.createDataFrame([(i, bytearray(p) if p is not None else None)
                                for i, (p, _) in enumerate(PAYLOAD_CASES)], "i int, payload binary")
    rows = {r.i: r for r in with_decoded_payload(df).collect()}
    for i, (_, reason) in enumerate(PAYLOAD_CASES):
        assert rows[i].reason == reason, (PAYLOAD_CASES[i][0], rows[i].reason)
    g = rows[0]
    assert (g.equipment_id, g.equipment_type, g.timestamp, g.engine_hours, g.temperature_c,
            g.fault_code) == ("TOW-001", "tow_tractor", "2026-03-04T10:00:00Z", 12.0, 78.2, None)
    assert sorted(g.payload_keys) == sorted(["equipment_id", "equipment_type", "timestamp",
                                             "engine_hours", "temperature_c", "fault_code",
                                             "firmware", "diag"])
    assert math.isnan(rows[1].temperature_c) and rows[1].engine_hours == -math.inf
    assert rows[2].equipment_id == "tow_001\n" and rows[2].temperature_c is None
    assert rows[17].equipment_id is None and rows[17].payload_keys == ["equipment_id"]
    assert rows[4].payload_keys is None


def test_encode_round_trip(spark):
    rows = [("TOW-001", "tow_tractor", "2026-03-04T10:00:00Z", 12.5, float("nan"), None),
            ("é \"q\"\n", "", "x", float("inf"), -0.0, "LOW_OIL "),
            (None, None, None, None, None, None), ("A", "B", "C", 1e-300, 7.82e1, "x")]
    df = spark.createDataFrame(rows, "equipment_id string, equipment_type string, timestamp string, "
                                     "engine_hours double, temperature_c double, fault_code string")
    enc = df.select("*", encode_reading().alias("json"))
    back = with_decoded_payload(enc.select("json", F.col("json").cast("binary").alias("payload")))
    again = back.select("json", encode_reading().alias("json2"), "reason")
    for r in again.collect():
        assert r.reason is None and r.json == r.json2
    first = enc.collect()[0].json
    assert first.startswith('{"equipment_id":"TOW-001","equipment_type":"tow_tractor","timestamp"')
    assert '"temperature_c":NaN' in first and first.endswith('"fault_code":null}')


def test_keys_and_codes(spark):
    df = spark.createDataFrame([("TOW-001", "2026-03-04T10:11:12.5+00:00", 7),
                                ("TOW-001", None, 8), (None, "2026-03-04", 9)],
                               "id string, ts string, u long")
    got = [tuple(r) for r in df.select(event_key("id", "ts"), schedule_key("id", "ts", "u")).collect()]
    assert got == [("TOW-001_2026-03-04T10-11-12.5+00-00.json", "TOW-001_2026-03-04T10:11:12.5+00:00_7"),
                   (None, None), (None, None)]
    codes = one_col(spark, [" low_oil", "OVERHEAT\n", "  ", "", None], clean_fault_code)
    assert codes == ["LOW_OIL", "OVERHEAT", None, None, None]


def test_encode_query_round_trips_every_odd_reading(spark, odd):
    from tarmac.functions.payloads import READING_FIELDS
    from tarmac.plans import telemetry
    from tests.compare import assert_same_rows
    enc = telemetry.encode_readings_json(spark, odd)
    back = with_decoded_payload(enc.select("topic", "kafka_partition", "kafka_offset", "json",
                                           F.col("json").cast("binary").alias("payload")))
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    assert back.select("json", encode_reading().alias("again")).filter("json <> again").count() == 0
    decoded = telemetry.decode_telemetry_payloads(spark, odd).filter(~F.col("is_corrupt"))
    assert_same_rows(back.select("topic", "kafka_partition", "kafka_offset", *READING_FIELDS).collect(),
                     decoded.select("topic", "kafka_partition", "kafka_offset", *READING_FIELDS).collect())


def test_decoder_refuses_trailing_text_and_takes_repeated_keys(spark):
    # payloads made up for the test
    texts = ['{"equipment_id":"A"}] xyz', '{"equipment_id":"A"},"end"] x', '{"equipment_id":"A"} {}', '[1]', '',
             '{"equipment_id":"A","diag":{"k":1,"k":2}}', '{"equipment_id":"A","equipment_id":"B"}', '{"equipment_id":7}']
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "i int, payload binary")
    out = {r.i: r for r in with_decoded_payload(df).collect()}
    assert [out[i].reason for i in range(8)] == ["not_json", "not_json", "not_json", "not_object", "not_json", None, None, "wrong_type"]
    assert out[5].equipment_id == "A" and out[5].payload_keys == ["equipment_id", "diag"]
    assert out[6].equipment_id == "B" and out[6].payload_keys == ["equipment_id"]


def test_plain_payloads_decode_as_with_further_keys(spark):
    # readings made up for the test; the further key has them decoded the general way
    fields = ['"equipment_id": "TOW-001"', '"fault_code":null', '"engine_hours": -0.0', '"temperature_c": 1234567.12345678',
              '"timestamp": "a: b, c"', '"engine_hours": 12, "engine_hours": 0.1', '"temperature_c": -0',
              '"fault_code": 5', '"engine_hours": "5"', '"temperature_c": 01', '"timestamp": "\\u0041"', '"engine_hours": NaN']
    texts = [(i, f"{{{f}}}", f'{{{f}, "diag": [1]}}') for i, f in enumerate(fields)]
    df = spark.createDataFrame(texts, "i int, plain string, further string")
    plain, further = (with_decoded_payload(df.select("i", F.col(c).cast("binary").alias("payload"))).drop("payload").orderBy("i").collect()
                      for c in ("plain", "further"))
    for one, other in zip(plain, further):
        keys = [k for k in other.payload_keys or [] if k != "diag"] or None
        assert repr(one[:-1]) == repr(other[:-1]) and one.payload_keys == keys
    assert [r.i for r in plain if r.reason] == [7, 8, 9]
