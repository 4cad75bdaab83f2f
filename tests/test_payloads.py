"""Payload decoding and parsing rules, on hand-made messages (all made up for the test)."""

from pyspark.sql import functions as F

from clientscore.functions import payload as P
from clientscore.operators import messages as M


def _classify(spark, payloads):
    rows = [(i, None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8"))) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "seq BIGINT, value BINARY")
    out = M.classify_messages(df).orderBy("seq").collect()
    return [(r["id"], r["client_id"], r["reason"]) for r in out]


def test_accepted_shapes(spark):
    got = _classify(spark, [
        '{"id":1,"client_id":7}',
        '{"id":2,"client_id":7,"x":1}',
        '{"id":3}',
        ' {\n "client_id": 7, "id": 4 }\n',
        '{"id":5,"client_id":"7"}',
        '{"id":-9223372036854775808,"client_id":null}',
        '{"id":9223372036854775807,"client_id":3000000000}',
        '{"id":6,"note":"naïve 検証"}',
    ])
    assert got == [
        (1, 7, None), (2, 7, None), (3, None, None), (4, 7, None), (5, None, None),
        (-9223372036854775808, None, None), (9223372036854775807, 3000000000, None), (6, None, None),
    ]


def test_rejected_reasons(spark):
    got = _classify(spark, [
        None, "", "  \n\t", "not json", '{"id":4,"client_', "[1, 2]", '"text"', "{'id':1}",
        '{"id":1,"x":NaN}', '{"id":1} trailing',
        '{"row_id":4,"client_id":7}', '{"ID":6,"client_id":7}', '{"Id":6}', '{"id":"5"}', '{"id":1.5}',
        '{"id":1e3}', '{"id":9223372036854775808}', '{"id":null}', "{}",
        b'{"id":1,"n":"\xff\xfe"}',
    ])
    reasons = [r[2] for r in got]
    assert reasons == ["empty"] * 3 + ["not_json"] * 7 + ["bad_id"] * 9 + ["not_json"]
    assert all(r[0] is None and r[1] is None for r in got)


def test_decode_replaces_invalid_bytes(spark):
    raw = [b"ab\xe6\xa4", b"a\xed\xa0\x80b", b"", None, b"plain"]
    df = spark.createDataFrame(list(enumerate(raw)), "seq BIGINT, value BINARY")
    got = [r["text"] for r in M.decode_messages(df).orderBy("seq").collect()]
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_dedupe_keeps_one_row_per_seq(spark):
    df = spark.createDataFrame([(1, b"a"), (1, b"a"), (2, b"a")], "seq BIGINT, value BINARY")
    assert M.dedupe_notifications(df).count() == 2


def test_canonical_payload_round_trip(spark):
    df = spark.createDataFrame([(1, 10, 7), (2, 11, None), (3, -5, 9223372036854775807)], "seq BIGINT, id BIGINT, client_id BIGINT")
    keyed = M.rekey_notifications(df)
    keys = {r["seq"]: r["msg_key"] for r in keyed.collect()}
    assert keys[1] == b"7" and keys[2] is None
    reparsed = M.parse_notifications(keyed.select("seq", "value")).orderBy("seq").collect()
    assert [(r["id"], r["client_id"]) for r in reparsed] == [(10, 7), (11, None), (-5, 9223372036854775807)]


def test_payload_field_counts(spark):
    df = spark.createDataFrame(
        [(1, b'{"id":1,"a":null}'), (1, b'{"id":1,"a":null}'), (2, b'{"id":2,"ID":3,"id":4}'), (3, b"bad")],
        "seq BIGINT, value BINARY",
    )
    got = {r["field"]: r["n_messages"] for r in M.payload_field_counts(df).collect()}
    assert got == {"id": 2, "a": 1, "ID": 1}


def test_top_level_fields_null_for_invalid(spark):
    df = spark.createDataFrame([(b"[1]",), (b"{}",)], "value BINARY")
    got = [r[0] for r in df.select(P.top_level_fields(F.col("value"))).collect()]
    assert got == [None, []]
