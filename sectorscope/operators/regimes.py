"""Analyses of the monthly regime dimension: counts, spells, transitions, clusters.

The regime dimension holds one row per calendar month, a few hundred rows however
large the bar tables grow, so the global (unpartitioned) month-order windows here
sort a bounded input on one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.config import DEFAULT, REGIME_LABELS, Settings
from sectorscope.functions.columns import annualized_mean_return
from sectorscope.functions.joins import broadcast_if_small
from sectorscope.operators.marts import with_warehouse



def month_order():
    """All dimension rows in month order (a single, bounded partition)."""
    return Window.orderBy("month")


def regime_month_counts(regimes: DataFrame, spark: SparkSession) -> DataFrame:
    """Months per regime label (all five, zero included) with first and last month."""
    labels = spark.createDataFrame([(label,) for label in REGIME_LABELS],
                                   "economic_regime string")
    counts = regimes.groupBy("economic_regime").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))
    return (
        labels.join(counts, "economic_regime", "left")
        .select("economic_regime", F.coalesce("months", F.lit(0)).cast("long").alias("months"),
                "first_month", "last_month")
        .orderBy("economic_regime")
    )


def regime_spells(regimes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive dimension rows sharing a regime (gaps do not break runs)."""
    by_label = Window.partitionBy("economic_regime").orderBy("month")
    islands = regimes.select(
        "month", "economic_regime",
        (F.row_number().over(month_order()) - F.row_number().over(by_label)).alias("island"))
    return (
        islands.groupBy("economic_regime", "island")
        .agg(F.min("month").alias("spell_start"), F.max("month").alias("spell_end"),
             F.count(F.lit(1)).alias("months"))
        .select("spell_start", "spell_end", "economic_regime", "months")
        .orderBy("spell_start")
    )


def regime_transitions(regimes: DataFrame) -> DataFrame:
    """Each pair of consecutive dimension rows as a (from, to) transition."""
    return (
        regimes.select(F.col("economic_regime").alias("from_regime"),
                       F.lead("economic_regime").over(month_order()).alias("to_regime"))
        .where(F.col("to_regime").isNotNull())
    )


def regime_transition_matrix(regimes: DataFrame) -> DataFrame:
    """Observed transition counts and probabilities (share of the from-regime's exits)."""
    counts = regime_transitions(regimes).groupBy("from_regime", "to_regime").agg(
        F.count(F.lit(1)).alias("transitions"))
    leaving = Window.partitionBy("from_regime")
    return (
        counts.withColumn("probability",
                          F.col("transitions") / F.sum("transitions").over(leaving))
        .orderBy("from_regime", "to_regime")
    )


def cesaro_limit(labels: list[str], edges: list[tuple[str, str, float]]) -> np.ndarray:
    """Long-run average of uniform-start iterates of the chain ``edges`` over ``labels``.

    A label with no exit stays put. The running average (1/N) sum_k u P^k is evaluated
    by repeated doubling, M_2n = (M_n + P^n M_n) / 2, to N = 2**60 steps, which reaches
    the limit to machine precision even for periodic chains.
    """
    index = {label: i for i, label in enumerate(labels)}
    n = len(labels)
    p = np.zeros((n, n))
    for a, b, prob in edges:
        p[index[a], index[b]] += prob
    for i in range(n):
        total = p[i].sum()
        if total == 0:
            p[i, i] = 1.0
        else:
            p[i] /= total
    mean, power = np.eye(n), p.copy()
    for _ in range(60):
        mean = (mean + mean @ power) / 2.0
        power = power @ power
    share = np.full(n, 1.0 / n) @ mean
    return share / share.sum()


def regime_stationary_distribution(regimes: DataFrame, spark: SparkSession) -> DataFrame:
    """Long-run share of months per regime implied by the empirical transitions.

    The transition matrix has at most one row per label pair (25 for five labels), so
    it is collected and solved with numpy; only that bounded matrix leaves Spark.
    """
    labels = sorted(r[0] for r in regimes.select("economic_regime").distinct().collect())
    edges = [(r[0], r[1], float(r[2])) for r in
             regime_transition_matrix(regimes).select("from_regime", "to_regime",
                                                      "probability").collect()]
    share = cesaro_limit(labels, edges) if labels else []
    rows = [(label, float(s)) for label, s in zip(labels, share)]
    return spark.createDataFrame(rows, "economic_regime string, share double")


def next_month_regime_forecast(regimes: DataFrame, spark: SparkSession) -> DataFrame:
    """Forecast the regime of the month after the latest one from the transition matrix.

    A first-order Markov forecast: the distribution of next regimes observed after the
    latest month's regime. One row per possible next regime with its probability and a
    rank (1 = most likely, ties by label). When the latest regime was never left, the
    forecast is persistence with probability 1.
    """
    latest = regimes.orderBy(F.desc("month")).limit(1).select(
        F.col("month").alias("current_month"), F.col("economic_regime").alias("current_regime"))
    matrix = regime_transition_matrix(regimes)
    options = latest.join(matrix, latest.current_regime == matrix.from_regime, "left")
    choices = options.select(
        F.add_months("current_month", 1).alias("forecast_month"), "current_month",
        "current_regime",
        F.coalesce("to_regime", "current_regime").alias("economic_regime"),
        F.coalesce("probability", F.lit(1.0)).alias("probability"))
    rank = Window.orderBy(F.desc("probability"), F.asc("economic_regime"))
    return choices.withColumn("rank", F.row_number().over(rank).cast("long")).orderBy("rank")


def regime_clusters(regimes: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster months with complete macro measures into ``k`` groups (k-means).

    Measures are standardised by their mean and population standard deviation. Spark
    ML's k-means gives the starting centres; Lloyd rounds (assign each month to the
    nearest centre, move each centre to its months' mean) then repeat until no centre
    moves, so every month sits with its nearest cluster mean. Each round is one small
    aggregate over the cached months; only the k means reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    measures = ["fed_funds_rate", "inflation_rate_yoy", "unemployment_rate"]
    months = regimes.where(F.col("fed_funds_rate").isNotNull()
                           & F.col("inflation_rate_yoy").isNotNull()
                           & F.col("unemployment_rate").isNotNull())
    stats = months.agg(*[F.avg(m).alias(f"mu_{m}") for m in measures],
                       *[F.stddev_pop(m).alias(f"sd_{m}") for m in measures]).first()
    z_cols = []
    for m in measures:
        mu, sd = stats[f"mu_{m}"], stats[f"sd_{m}"]
        z_cols.append((F.col(m) - F.lit(mu)) / F.lit(sd) if mu is not None and sd else F.lit(0.0))
    points = months.select("month", "economic_regime",
                           *[c.cast("double").alias(f"z{i}")
                             for i, c in enumerate(z_cols)]).cache()
    n = points.select("z0", "z1", "z2").distinct().count()  # fewer points make fewer clusters
    if n == 0:
        return points.select("month", F.lit(None).cast("long").alias("cluster"),
                             "economic_regime")
    k = min(k, n)
    features = VectorAssembler(inputCols=["z0", "z1", "z2"], outputCol="features")
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0).fit(features.transform(points))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) < k:
        held = points.withColumn("cluster", _nearest(centres))
        centres += _farthest_points(held, centres, k - len(centres))
    while True:
        nearest = _nearest(centres)
        current = points.withColumn("cluster", nearest)
        means = current.groupBy("cluster").agg(*[F.avg(f"z{i}").alias(f"m{i}") for i in range(3)])
        fresh = {int(r["cluster"]): [r["m0"], r["m1"], r["m2"]] for r in means.collect()}
        new_centres = [fresh.get(i, centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in fresh]
        if empty:
            # An emptied cluster restarts at the month farthest from its own centre.
            far = _farthest_points(current, centres, len(empty))
            for i, point in zip(empty, far):
                new_centres[i] = point
        moved = max(abs(a - b) for old, new in zip(centres, new_centres)
                    for a, b in zip(old, new))
        centres = new_centres
        if moved <= 1e-12:
            break
    return current.select("month", F.col("cluster").cast("long").alias("cluster"),
                           "economic_regime").orderBy("month")


def _farthest_points(assigned: DataFrame, centres: list[list[float]], n: int) -> list[list[float]]:
    """The ``n`` points farthest from their assigned centre (a top-n, not a collect)."""
    own = None
    for j, c in enumerate(centres):
        d = sum((F.col(f"z{i}") - F.lit(c[i])) ** 2 for i in range(3))
        own = F.when(F.col("cluster") == j, d) if own is None else own.when(F.col("cluster") == j, d)
    rows = assigned.withColumn("_d", own).orderBy(F.desc("_d"), "month").limit(n).collect()
    return [[r["z0"], r["z1"], r["z2"]] for r in rows]


def _nearest(centres: list[list[float]]):
    """Index of the nearest centre (squared Euclidean), lowest index on ties."""
    dists = [sum((F.col(f"z{i}") - F.lit(c[i])) ** 2 for i in range(3)) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    chain = None
    for j, d in enumerate(dists):
        chain = F.when(d == best, j) if chain is None else chain.when(d == best, j)
    return chain


REGIME_MONTH_COUNTS_BODY = """
SELECT l.economic_regime, coalesce(c.months, 0) AS months, c.first_month, c.last_month
FROM (VALUES ('High Inflation / Tightening'), ('High Inflation / Accommodative'),
             ('Near-Zero Rates'), ('High Unemployment'), ('Normal')) l(economic_regime)
LEFT JOIN (SELECT economic_regime, count(*) AS months, min(month) AS first_month,
                  max(month) AS last_month FROM dim_economic_regime GROUP BY 1) c
USING (economic_regime) ORDER BY 1
"""

REGIME_SPELLS_BODY = """
SELECT min(month) AS spell_start, max(month) AS spell_end, economic_regime, count(*) AS months
FROM (SELECT month, economic_regime,
             row_number() OVER (ORDER BY month)
             - row_number() OVER (PARTITION BY economic_regime ORDER BY month) AS island
      FROM dim_economic_regime)
GROUP BY economic_regime, island ORDER BY spell_start
"""

REGIME_TRANSITION_MATRIX_BODY = """
SELECT from_regime, to_regime, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_regime) AS probability
FROM (SELECT from_regime, to_regime, count(*) AS transitions
      FROM (SELECT economic_regime AS from_regime,
                   lead(economic_regime) OVER (ORDER BY month) AS to_regime
            FROM dim_economic_regime)
      WHERE to_regime IS NOT NULL GROUP BY 1, 2)
ORDER BY 1, 2
"""

REGIME_MONTH_COUNTS_SQL = with_warehouse(REGIME_MONTH_COUNTS_BODY)
REGIME_SPELLS_SQL = with_warehouse(REGIME_SPELLS_BODY)
REGIME_TRANSITION_MATRIX_SQL = with_warehouse(REGIME_TRANSITION_MATRIX_BODY)


def regime_changes(regimes: DataFrame) -> DataFrame:
    """Months whose regime differs from the previous dimension row: (month, from, to)."""
    prev = F.lag("economic_regime").over(month_order())
    return (regimes.select("month", prev.alias("from_regime"),
                           F.col("economic_regime").alias("to_regime"))
            .where(F.col("from_regime").isNotNull() & (F.col("from_regime") != F.col("to_regime"))))


def sector_returns_after_regime_change(fact: DataFrame, regimes: DataFrame,
                                       horizon_months: int = 3,
                                       settings: Settings = DEFAULT) -> DataFrame:
    """Annualised sector returns in the first months of each new regime, by transition.

    Each change month and the ``horizon_months - 1`` months after it form a window; the
    weekday fact rows with a sector that fall in a window count toward its (from, to)
    transition. ``changes`` is how many changes contributed rows. The windows are one
    row per change and month (bounded by the calendar), broadcast after a size check,
    so the fact is filtered map-side and aggregated with one shuffle.
    """
    windows = regime_changes(regimes).select(
        F.col("month").alias("change_month"), "from_regime", "to_regime",
        F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1))).alias("k")
    ).selectExpr("change_month", "from_regime", "to_regime",
                 "add_months(change_month, k) AS window_month")
    windows = broadcast_if_small(windows, settings.broadcast_max_bytes)
    rows = fact.where("is_weekday AND sector IS NOT NULL").withColumn(
        "window_month", F.expr("trunc(price_date, 'month')"))
    return (
        rows.join(windows, "window_month")
        .groupBy("from_regime", "to_regime", "sector")
        .agg(annualized_mean_return("daily_return_pct", settings.trading_days_per_year)
             .alias("annualized_return"),
             F.expr("count(1)").alias("trading_days"),
             F.expr("count(DISTINCT change_month)").alias("changes"))
        .orderBy("from_regime", "to_regime", "sector")
    )


SECTOR_RETURNS_AFTER_REGIME_CHANGE_SQL = with_warehouse("""
, changes AS (
  SELECT month AS change_month, from_regime, economic_regime AS to_regime FROM (
    SELECT month, economic_regime,
           lag(economic_regime) OVER (ORDER BY month) AS from_regime FROM dim_economic_regime)
  WHERE from_regime IS NOT NULL AND from_regime <> economic_regime),
windows AS (
  SELECT change_month, from_regime, to_regime,
         CAST(change_month + to_months(k) AS DATE) AS window_month
  FROM changes, range(0, 3) r(k))
SELECT w.from_regime, w.to_regime, f.sector,
       round(CAST(sum(CAST(round(f.daily_return_pct * 10000) AS BIGINT)) AS DOUBLE)
             / CAST(nullif(count(f.daily_return_pct), 0) AS DOUBLE) / 10000.0::DOUBLE
             * 252.0::DOUBLE, 2) + 0.0 AS annualized_return,
       count(*) AS trading_days, count(DISTINCT w.change_month) AS changes
FROM fct_stock_performance f
JOIN windows w ON CAST(date_trunc('month', f.price_date) AS DATE) = w.window_month
WHERE f.is_weekday AND f.sector IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""")


def sector_drawdowns_by_regime(fact: DataFrame, regimes: DataFrame,
                               settings: Settings = DEFAULT) -> DataFrame:
    """Deepest peak-to-trough fall of an equal-weight sector index within each regime spell.

    Per sector and weekday, the index moves by the mean open-to-close return of the
    sector's fact rows that day. Within a spell the index starts at 1 and compounds these
    moves; ``max_drawdown_pct`` is the largest fall from a running peak (the start
    counts as a peak), in percent, 0 when the index never falls. The windows are keyed
    by (spell, sector) over one row per trading day, so no task holds more than a spell's
    days of one sector, whatever the number of tickers or repeated bars.
    """
    spells = regime_spells(regimes).select("spell_start", "spell_end", "economic_regime")
    months = (regimes.select("month", "economic_regime")
              .join(spells, "economic_regime")
              .where("month BETWEEN spell_start AND spell_end")
              .select("month", "spell_start", "spell_end", "economic_regime"))
    months = broadcast_if_small(months, settings.broadcast_max_bytes)
    daily = (fact.where("is_weekday AND sector IS NOT NULL AND daily_return_pct IS NOT NULL")
             .groupBy("sector", "price_date")
             .agg(F.expr("avg(daily_return_pct)").alias("r"))
             .withColumn("month", F.expr("trunc(price_date, 'month')"))
             .join(months, "month"))
    by_day = Window.partitionBy("spell_start", "sector").orderBy("price_date")
    level = daily.withColumn(
        "log_level", F.sum(F.expr("ln(greatest(1 + r / 100, 1e-12))")).over(by_day))
    peak = F.greatest(F.max("log_level").over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
                      F.lit(0.0))
    drawdown = level.withColumn("peak", peak).withColumn("dd", F.expr("1 - exp(log_level - peak)"))
    return (
        drawdown.groupBy("spell_start", "spell_end", "economic_regime", "sector")
        .agg(F.expr("count(1)").alias("trading_days"),
             F.expr("round(max(dd) * 100, 4)").alias("max_drawdown_pct"))
        .orderBy("spell_start", "sector")
    )

SECTOR_DRAWDOWNS_BY_REGIME_SQL = with_warehouse(f"""
, spells AS ({REGIME_SPELLS_BODY.replace("ORDER BY spell_start", "")}),
months AS (
  SELECT d.month, s.spell_start, s.spell_end, s.economic_regime
  FROM dim_economic_regime d JOIN spells s USING (economic_regime)
  WHERE d.month BETWEEN s.spell_start AND s.spell_end),
daily AS (
  SELECT sector, price_date, avg(daily_return_pct) AS r FROM fct_stock_performance
  WHERE is_weekday AND sector IS NOT NULL AND daily_return_pct IS NOT NULL GROUP BY 1, 2),
lv AS (
  SELECT m.spell_start, m.spell_end, m.economic_regime, d.sector, d.price_date,
         sum(ln(greatest(1 + d.r / 100, 1e-12))) OVER (
           PARTITION BY m.spell_start, d.sector ORDER BY d.price_date) AS log_level
  FROM daily d JOIN months m ON CAST(date_trunc('month', d.price_date) AS DATE) = m.month),
pk AS (
  SELECT *, greatest(max(log_level) OVER (
           PARTITION BY spell_start, sector ORDER BY price_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS peak
  FROM lv)
SELECT spell_start, spell_end, economic_regime, sector, count(*) AS trading_days,
       round(max(1 - exp(log_level - peak)) * 100, 4) + 0.0 AS max_drawdown_pct
FROM pk GROUP BY 1, 2, 3, 4 ORDER BY spell_start, sector""")
