import datetime as dt
import time

from tidewatch.functions.columns import live_endpoint, live_method
from tidewatch.sources import events as ev

UTC = dt.timezone.utc
RECEIVED = dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=UTC)

# Request messages made up for the test.
PAYLOADS = [
    (1, '{"host": "a", "request": "GET /x HTTP/1.0", "status": "200", "bytes": "123.9", '
        '"timestamp": "1709251651.3390975", "latency": " 12.5 "}'),
    (2, '{"request": "GET"}'),
    (3, '{"host": "a", "latency": "slow"}'),
    (4, '{"host": "a", "timestamp": "garbage"}'),
    (5, '{"host": "a", "timestamp": ""'),
    (6, '[1, 2]'),
    (7, '{"host": "b", "bytes": "-", "timestamp": "1709251651", "latency": "1e2", "status": "503"}'),
    (8, '{"host": "a", "request": "GET /x HTTP/1.0", "status": "200", "bytes": "7", '
        '"timestamp": "1709251651.3390975", "latency": "99"}'),
]


def test_normalize_defaults_and_drops(spark):
    df = spark.createDataFrame([(i, "svc", RECEIVED, p) for i, p in PAYLOADS],
                               "entry_id bigint, service string, received_at timestamp, payload string")
    got = {r.entry_id: r for r in ev.normalize(df).collect()}
    assert set(got) == {1, 2, 7, 8}
    one = got[1]
    assert (one.method, one.endpoint, one.bytes, one.latency, one["count"]) == ("GET", "/x", 123, 12.5, 1)
    assert one.time == dt.datetime(2024, 3, 1, 0, 7, 31, 339098)
    two = got[2]
    assert (two.method, two.endpoint, two.host, two.status, two.latency, two.bytes) == (
        "UNKNOWN", "unknown_path", "unknown_host", "200", 0.0, 0)
    assert two.time == dt.datetime(2024, 3, 1)
    assert (got[7].bytes, got[7].latency, got[7].status) == (0, 100.0, "503")

    up = ev.upsert(ev.normalize(df)).collect()
    same = [r for r in up if r.host == "a" and r.endpoint == "/x"]
    assert len(same) == 1 and same[0].latency == 99.0 and same[0].bytes == 7


def test_only_single_json_objects_count(spark):
    # Payloads made up for the test.
    payloads = ["{'host': 'x'}", '{"host": "a"} {"host": "b"}', '{"host": "a"}, {"host": "b"}', '{"host": "a"} junk}', "null",
                '{"latency": "1e400"}', '{"host": "x"}]', '{"host": "x"}] junk', '{"host": "x"}]}', '\t{"host": "ok"}\r\n', "", None, "{}"]
    df = spark.createDataFrame([(i, "svc", RECEIVED, p) for i, p in enumerate(payloads)],
                               "entry_id bigint, service string, received_at timestamp, payload string")
    assert {r.entry_id: r.host for r in ev.normalize(df).collect()} == {9: "ok", 12: "unknown_host"}


def test_request_tokens_take_time_in_proportion_to_the_request(spark):
    # Requests made up for the test. Their white space is ASCII; others count as letters.
    long = "GET" + " " * 400_000 + "/x"
    requests = [" \tGET\n /x  HTTP/1.0 ", "GET /x", " GET ", "", None, "  ", "a b", "\x0bGET\x0cé\r", long]
    df = spark.createDataFrame(list(enumerate(requests)), "id int, request string")
    began = time.monotonic()
    got = df.select("id", live_method("request"), live_endpoint("request")).collect()
    none = ("UNKNOWN", "unknown_path")
    assert [tuple(r)[1:] for r in sorted(got)] == [("GET", "/x"), ("GET", "/x"), none, none, none, none, none,
                                                   ("GET", "é"), ("GET", "/x")]
    assert time.monotonic() - began < 30
