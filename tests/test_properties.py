"""Property tests: the cleaning and reports against brute-force Python, on odd rows."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.operators import analytics as A
from marketpanel.operators import cleaning as Cl
from marketpanel.operators.metrics import build_metrics
from tests.helpers import assets_df, prices_df, raw_df

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
AMOUNT = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.01, 1e6, allow_nan=False))
ROW = st.tuples(st.sampled_from(["a", "a ", "A", "b"]), st.integers(0, 4), AMOUNT, AMOUNT, st.integers(0, 30))


def _brute_price_table(rows):
    best = {}
    for cid, d, price, vol, seq in rows:
        key = (cid, d)
        if key not in best or seq > best[key][-1]:
            best[key] = (price, vol, seq)
    return sorted(
        (cid, d, _clean(p), _clean(v)) for (cid, d), (p, v, _) in best.items() if _clean(p) is not None
    )


def _clean(v):
    return None if v is None or math.isnan(v) else v


def _rows(raw_rows):
    # rows sharing a seq must be identical: derive the values from the seq
    by_seq = {}
    out = []
    for cid, d, price, vol, seq in raw_rows:
        cid, d, price, vol = by_seq.setdefault(seq, (cid, d, price, vol))
        out.append((cid, d, price, vol, seq))
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, max_size=25))
def test_price_table_matches_brute_force(spark, raw_rows):
    rows = _rows(raw_rows)
    raw = raw_df(spark, [(c, dt.date(2025, 1, 1 + d), p, None, v, T0, s) for c, d, p, v, s in rows])
    got = sorted(
        (r["crypto_id"], (r["date"] - dt.date(2025, 1, 1)).days, r["price_usd"], r["total_volume"])
        for r in Cl.price_table(raw).collect()
    )
    assert got == _brute_price_table(rows)


def test_reports_do_not_depend_on_partitioning(spark):
    rows = [(f"id{i % 7}", dt.date(2025, 1, 1) + dt.timedelta(days=d), 1.0 + (i * d) % 13, 1e9 * (i % 5 + 1), 1e6)
            for i in range(7) for d in range(60)]
    assets = assets_df(spark, [(f"id{i}", f"S{i % 4}", f"n{i % 4}") for i in range(7)])
    p = prices_df(spark, rows)
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        m = build_metrics(p.repartition(int(parts)))
        results.append((
            A.volatility_profile(assets, m, as_of=dt.date(2025, 2, 1)).collect(),
            A.market_dominance(assets, p).collect(),
            A.weekly_trends(assets, p, as_of=dt.date(2025, 1, 15)).collect(),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def _brute_metrics(rows):
    """build_metrics by plain loops: rows are (asset, day, price, volume) of one price table."""
    out = {}
    by_asset = {}
    for a, d, p, v in rows:
        by_asset.setdefault(a, []).append((d, p, v))
    for a, series in by_asset.items():
        series.sort()
        rets, filled = [], []
        last_v = None
        for i, (d, p, v) in enumerate(series):
            prev = series[i - 1][1] if i else None
            rets.append(None if prev in (None, 0.0) else (p / prev - 1) * 100)
            last_v = v if v is not None else last_v
            filled.append(last_v)
        for i, (d, p, v) in enumerate(series):
            if rets[i] is None:
                continue

            def vol(n):
                frame = rets[i - n + 1:i + 1] if i + 1 >= n else []
                if len(frame) < n or any(x is None for x in frame):
                    return None
                m = sum(frame) / n
                return math.sqrt(sum((x - m) ** 2 for x in frame) / (n - 1))

            u, w = (filled[i - 1] if i else None), filled[i]
            vc = None if i == 0 or u in (None, 0.0) or w is None else (w / u - 1) * 100
            out[(a, d)] = (rets[i], vol(7), vol(30), vc)
    return out


SERIES = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.integers(0, 60),
        st.one_of(st.just(0.0), st.floats(0.5, 50, allow_nan=False)),
        st.one_of(st.none(), st.just(0.0), st.floats(1, 1e6, allow_nan=False)),
    ),
    min_size=1,
    max_size=90,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=10, deadline=None)
@given(SERIES)
def test_build_metrics_matches_brute_force(spark, rows):
    day0 = dt.date(2025, 1, 1)
    df = prices_df(spark, [(a, day0 + dt.timedelta(days=d), p, None, v) for a, d, p, v in rows])
    want = _brute_metrics(rows)
    got = {
        (r["crypto_id"], (r["date"] - day0).days): (r["daily_return"], r["volatility_7d"], r["volatility_30d"], r["volume_change_24h"])
        for r in build_metrics(df).collect()
    }
    assert set(got) == set(want)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], values)
