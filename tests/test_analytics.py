"""Queries without a single exact answer, checked by their defining property or by a
brute-force computation over the same rows."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.operators import classify, regimes
from sectorscope.plans import catalog
from sectorscope.plans.models import Warehouse
from tests.conftest import duck, rows_of


def test_stationary_distribution_is_invariant(spark, sf001):
    shares = {r[0]: r[1] for r in catalog.regime_stationary_distribution(spark, sf001).collect()}
    matrix = rows_of(catalog.regime_transition_matrix(spark, sf001))
    labels = sorted(shares)
    p = np.zeros((len(labels), len(labels)))
    for a, b, _, prob in matrix:
        p[labels.index(a), labels.index(b)] = prob
    for i in range(len(labels)):
        if p[i].sum() == 0:
            p[i, i] = 1.0
    pi = np.array([shares[label] for label in labels])
    assert abs(pi.sum() - 1) < 1e-9
    assert np.abs(pi @ p - pi).max() < 1e-6


def test_cesaro_limit_of_periodic_chain():
    share = regimes.cesaro_limit(["a", "b"], [("a", "b", 1.0), ("b", "a", 1.0)])
    assert np.allclose(share, [0.5, 0.5])
    absorbing = regimes.cesaro_limit(["a", "b", "c"], [("a", "b", 1.0), ("b", "b", 1.0)])
    assert np.allclose(absorbing, [0.0, 2 / 3, 1 / 3])


def test_clusters_are_a_fixed_point(spark, sf001):
    months = catalog.regime_clusters(spark, sf001)
    dim = Warehouse(spark, sf001).dim_economic_regime
    pts = dim.where("fed_funds_rate IS NOT NULL AND inflation_rate_yoy IS NOT NULL "
                    "AND unemployment_rate IS NOT NULL").toPandas()
    cols = ["fed_funds_rate", "inflation_rate_yoy", "unemployment_rate"]
    z = (pts[cols] - pts[cols].mean()) / pts[cols].std(ddof=0)
    assigned = {r["month"]: r["cluster"] for r in months.collect()}
    labels = np.array([assigned[m] for m in pts["month"]])
    assert sorted(set(labels)) == list(range(5))
    centres = np.array([z[labels == k].mean().to_numpy() for k in range(5)])
    d = ((z.to_numpy()[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(labels)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_approx_quantiles_within_rank_error(spark, sf001):
    fact = Warehouse(spark, sf001).fct_stock_performance
    got = {r["sector"]: r for r in catalog.approx_return_quantiles_by_sector(spark, sf001).collect()}
    rows = (fact.where("is_weekday AND sector IS NOT NULL AND daily_return_pct IS NOT NULL")
            .select("sector", "daily_return_pct").toPandas())
    for sector, grp in rows.groupby("sector"):
        values = np.sort(grp["daily_return_pct"].to_numpy())
        n = len(values)
        assert got[sector]["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[sector][name]
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, odd):
    got = {r["year"]: r for r in catalog.approx_distinct_tickers_by_year(spark, odd).collect()}
    exact = duck(odd).execute("""
        SELECT year(date), count(*), count(DISTINCT upper(ticker)) FROM stock_prices
        WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 AND date >= DATE '2010-01-01'
        GROUP BY 1""").fetchall()
    for year, bars, tickers in exact:
        assert got[year]["bars"] == bars
        assert abs(got[year]["tickers_approx"] - tickers) <= 0.05 * tickers


def _brute_force_tables(page_html):
    """First-table rows by a plain Python scan: the expected result for the Spark version."""
    m = re.search(r"(?is)<table\b[^>]*>(.*?)</table\s*>", page_html)
    if not m:
        return []
    rows = re.findall(r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|$)", m.group(1))
    out, headers = [], None
    for row in rows:
        cells = re.findall(r"(?is)<(t[hd])\b[^>]*>(.*?)(?=<t[hd]\b|</tr\s*>|$)", row)
        texts = [" ".join(html.unescape(re.sub(r"(?s)<[^>]*>", "", c)).split()) or None
                 for _, c in cells]
        kinds = {k.lower() for k, _ in cells}
        if headers is None:
            if cells and kinds == {"th"}:
                headers = texts
            continue
        if cells and kinds == {"td"}:
            mapping = {}
            for i, h in enumerate(headers):
                if h is not None and h not in mapping:
                    mapping[h] = texts[i] if i < len(texts) else None
            out.append(mapping)
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_html_extract_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {(r["page_id"], r["row_number"]): r["cells"] for r in
           catalog.html_table_extract(spark, d).collect()}
    expected = {}
    for page_id, page in duck(d).execute("SELECT page_id, html FROM constituent_pages").fetchall():
        for i, cells in enumerate(_brute_force_tables(page) if page else [], start=1):
            expected[(page_id, i)] = cells
    assert got == expected


def test_classifier_holdout_accuracy(spark, data_root):
    d = f"{data_root}/sf0.1"
    fact = Warehouse(spark, d).fct_stock_performance
    pred = classify.sector_classifier_from_returns(fact)
    labels = classify.ticker_labels(fact)
    held = (pred.join(labels, "ticker").where("holdout AND label IS NOT NULL AND weekday_rows >= 250")
            .agg(F.count("*").alias("n"),
                 F.avg((F.col("label") == F.col("predicted_sector")).cast("double")).alias("acc"))
            .first())
    assert held["n"] == 0 or held["acc"] >= 0.5
    assert pred.where(F.col("predicted_sector").isNull()).count() == 0


def test_forecast_probabilities(spark, sf001):
    rows = catalog.next_month_regime_forecast(spark, sf001).collect()
    assert abs(sum(r["probability"] for r in rows) - 1.0) < 1e-9
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_anomaly_flags_find_inverted_ranges(spark):
    import datetime as dt
    rows = [("T", dt.date(2020, 1, d), 10.0, 11.0, 9.0, 10.0 + d * 0.01, 1) for d in range(1, 29)]
    rows.append(("T", dt.date(2020, 1, 29), 10.0, 9.0, 11.0, 10.0, 1))       # high below low
    rows.append(("T", dt.date(2020, 1, 30), 30.0, 31.0, 29.0, 30.0, 1))      # a tripled price
    bars = spark.createDataFrame(rows, "ticker string, price_date date, open_price double, "
                                       "high_price double, low_price double, close_price double, "
                                       "volume long")
    from sectorscope.operators.bars import bar_anomaly_flags
    flagged = {r["price_date"].day: set(r["flags"]) for r in bar_anomaly_flags(bars).collect()}
    assert "high_below_low" in flagged[29]
    assert "price_jump" in flagged[30]


def test_anomaly_flags_of_tickers_whose_changes_do_not_spread(spark):
    import datetime as dt
    from sectorscope.operators.bars import bar_anomaly_flags
    rows = [("TWO", dt.date(2020, 1, d), 10.0, 11.0, 9.0, 9.0 + d, 1) for d in (1, 2)]
    rows += [("FLAT", dt.date(2020, 1, d), 10.0, 11.0, 9.0, 10.0, 1) for d in range(1, 30)]
    rows.append(("FLAT", dt.date(2020, 1, 30), 10.0, 9.0, 11.0, 10.0, 1))    # high below low
    bars = spark.createDataFrame(rows, "ticker string, price_date date, open_price double, "
                                       "high_price double, low_price double, close_price double, "
                                       "volume long")
    flagged = [(r["ticker"], r["price_date"].day, r["jump_z"], set(r["flags"]))
               for r in bar_anomaly_flags(bars).collect()]
    assert flagged == [("FLAT", 30, None, {"high_below_low", "open_outside_range", "close_outside_range"})]


def test_clusters_on_few_distinct_points(spark):
    import datetime as dt
    # Made-up months: two tight groups and three lone points, so k=5 needs every group.
    values = [0, 0, 0, 0, 0, 10, 10, 10, 10, 20, 30, 40]
    rows = [(dt.date(2000 + i // 12, i % 12 + 1, 1), float(v), float(v), float(v), "Normal")
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "month date, fed_funds_rate double, "
                                     "inflation_rate_yoy double, unemployment_rate double, "
                                     "economic_regime string")
    out = regimes.regime_clusters(df).collect()
    assert len(out) == 12 and sorted({r["cluster"] for r in out}) == [0, 1, 2, 3, 4]
    by_value = {}
    for r, v in zip(sorted(out, key=lambda r: r["month"]), values):
        by_value.setdefault(v, set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_value.values())
