"""Peers over the whole market: many assets in several blocks, against pandas."""

import numpy as np
import pandas as pd

from marketpanel.operators.peers import correlated_peers
from tests.helpers import day


def test_peers_of_a_thousand_assets_in_blocks(spark):
    rng = np.random.default_rng(6)
    market = rng.normal(size=(90, 5))
    # Made-up returns: five common movements, missing days, assets that hardly ever or never move.
    values = market @ rng.normal(size=(5, 1000)) + rng.normal(size=(90, 1000))
    values[rng.random(values.shape) < 0.3] = np.nan
    values[:, 7], values[:, 8], values[:, 9] = 0.0, np.where(np.arange(90) == 3, 1e6, 0.1), values[:, 10]
    table = pd.DataFrame(values, columns=[f"a{i:04}" for i in range(1000)])
    rows = [(name, day(i), float(v)) for name in table for i, v in enumerate(table[name]) if v == v]
    found = correlated_peers(spark.createDataFrame(pd.DataFrame(rows, columns=["crypto_id", "date", "daily_return"])), block=150).toPandas()
    want = table.corr(min_periods=30)
    np.fill_diagonal(want.values, np.nan)
    assert set(found["crypto_id"]) == set(want.columns[want.notna().any()]) and "a0007" not in set(found["peer_id"])
    both = found.merge(found, left_on=["crypto_id", "peer_id"], right_on=["peer_id", "crypto_id"])
    assert len(both) and (both["correlation_x"] == both["correlation_y"]).all()
    for name, own in found[found["crypto_id"] != "a0008"].groupby("crypto_id"):
        own, best = own.sort_values("peer_rank"), want[name].drop("a0008").dropna().sort_values(ascending=False)[:10]
        assert np.allclose(own["correlation"], best, atol=1e-4) and np.allclose(own["correlation"], want.loc[own["peer_id"], name], atol=1e-9)


def test_series_are_not_sent_once_per_block(spark):
    rows = [(f"a{i}", day(n), float((i * n) % 7)) for i in range(40) for n in range(35)]
    found = correlated_peers(spark.createDataFrame(rows, "crypto_id string, date date, daily_return double"), block=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("MapInArrow")[1]
