import datetime as dt
import random

from tidewatch.operators import segments as seg

UTC = dt.timezone.utc


def _rows(spark, n=400, seed=3):
    # Random access rows made up for the test, with repeated timestamps and one exact repeat.
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        t = t0 + dt.timedelta(seconds=rnd.choice([0, 0, 1, 7, 90, 2000]) * (i // 3))
        req = rnd.choice(["GET /a HTTP/1.0", "POST /b HTTP/1.0", "get /c", "HEAD / HTTP/1.0"])
        rows.append((rnd.choice(["before", "after"]), f"h{rnd.randint(1, 5)}", t, req, 200, rnd.randint(-1, 500), "s"))
    rows.append(rows[5])  # an exact repeat
    return spark.createDataFrame(rows, "segment string, host string, timestamp timestamp, request string, "
                                       "status int, bytes bigint, site string")


def _brute(rows):
    out = []
    for segment in ("before", "after"):
        part = sorted((r for r in rows if r.segment == segment),
                      key=lambda r: (r.timestamp, r.host, r.request, r.status, r.bytes))
        for prev, cur in zip(part, part[1:]):
            method = cur.request[: len(cur.request) - len(cur.request.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))]
            if method:
                out.append((segment, cur.timestamp, cur.host, cur.request, (cur.timestamp - prev.timestamp).total_seconds()))
    return sorted(out)


def test_gaps_match_ordered_loop_for_any_slice(spark):
    df = _rows(spark)
    expected = _brute(df.collect())
    for slice_s in (1, 60, 900, 86400 * 30):
        got = sorted((r.segment, r.timestamp, r.host, r.request, r.iat)
                     for r in seg.inter_arrival(df, slice_s).collect())
        assert got == expected


def test_autocorrelation_matches_direct_sums(spark):
    import math

    rnd = random.Random(11)
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for g, n in (("p", 150), ("q", 40), ("flat", 30)):
        for i in range(n):
            v = None if (g == "p" and i % 17 == 0) else (5.0 if g == "flat" else float(rnd.randint(0, 9) + (i % 12)))
            rows.append((g, t0 + dt.timedelta(minutes=i), v))
    df = spark.createDataFrame(rows, "g string, t timestamp, v double")
    got = {(r.g, r.lag): (r.acf, r.band) for r in seg.autocorrelation(df, ["g"], "t", "v", 70).collect()}
    assert not any(k[0] == "flat" for k in got)
    for g in ("p", "q"):
        x = [r[2] for r in rows if r[0] == g and r[2] is not None]
        m = sum(x) / len(x)
        den = sum((a - m) ** 2 for a in x)
        acf = [sum((x[t] - m) * (x[t + k] - m) for t in range(len(x) - k)) / den for k in range(min(71, len(x)))]
        assert {k for (gg, k) in got if gg == g} == set(range(len(acf)))
        for k, a in enumerate(acf):
            ga, gb = got[(g, k)]
            assert math.isclose(ga, a, rel_tol=1e-9, abs_tol=1e-12)
            if k == 0:
                assert gb is None
            else:
                assert math.isclose(gb, 1.96 * math.sqrt((1 + 2 * sum(r * r for r in acf[1:k])) / len(x)), rel_tol=1e-9)


def test_kernel_density_integrates_to_one(spark):
    rnd = random.Random(5)
    rows = [("s", "v", float(rnd.gauss(10, 3))) for _ in range(300)] + [("s", "const", 1.0)] * 5
    df = spark.createDataFrame(rows, "segment string, variable string, value double")
    out = sorted(seg.kernel_density(df, ["segment", "variable"], "value").collect(), key=lambda r: r.point_index)
    assert {r.variable for r in out} == {"v"} and len(out) == 200
    area = sum((b.x - a.x) * (a.density + b.density) / 2 for a, b in zip(out, out[1:]))
    assert abs(area - 1.0) < 0.01 and all(r.density >= 0 for r in out)


def test_lags_count_rows_of_their_own_segment(spark):
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(g, t0 + dt.timedelta(minutes=i), 10 * i + len(g), i, None if i % 3 else i / 2)
            for g, n in (("before", 70), ("after", 4)) for i in range(n)]
    profile = spark.createDataFrame(rows, "segment string, timestamp timestamp, rps bigint, throughput bigint, cv double")
    got = {(r.segment, r.throughput): r for r in seg.lag_features(profile).collect()}
    assert len(got) == len(rows)
    for (segment, i), r in got.items():
        for n in seg.LAG_STEPS:
            earlier = got.get((segment, i - n))
            assert [r[f"{c}_lag_{n}"] for c in ("rps", "throughput", "cv")] == (
                [earlier.rps, earlier.throughput, earlier.cv] if earlier else [None] * 3)
