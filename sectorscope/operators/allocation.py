"""How sectors react to the economy: rotation, sensitivity, correlation and restated returns.

All of these start from sums of daily returns per sector and month (or day), in exact units of 1e-4 as
the returns are rounded to. The bars are aggregated once, with partial sums before the only shuffle;
everything after that works on a few rows for each sector and month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.config import ACCEPTED_SECTORS, DEFAULT, Settings
from sectorscope.operators import marts
from sectorscope.operators.marts import with_warehouse

DRIVERS = {"fed_funds_rate": "rate_effect", "inflation_rate_yoy": "inflation_effect",
           "unemployment_rate": "unemployment_effect"}
# Share of a driver's size that has to be its own for its effect to be told from the others'.
OWN_SHARE = 1e-12
# Shares of variance that differ by no more than this count as equal.
SAME_EFFECT = 1e-9
_MONTH = "trunc(price_date, 'month') AS month"


def _sums(fact: DataFrame, *keys: str) -> DataFrame:
    """Returns in units of 1e-4, how many there are and how many rows, per key."""
    return fact.groupBy(*(F.expr(key) for key in keys)).agg(
        F.expr("sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) AS units"),
        F.expr("count(daily_return_pct) AS returns"), F.expr("count(1) AS days"))


def _mean(units: str = "units", returns: str = "returns") -> Column:
    return F.expr(f"try_divide(CAST({units} AS DOUBLE), {returns}) / 10000")


def _annual(settings: Settings) -> Column:
    return F.round(_mean("sum(units)", "sum(returns)") * settings.trading_days_per_year, 2)


def _latest_labels(labels: DataFrame, dates: DataFrame, date: str, last_day: int) -> DataFrame:
    """For each of ``dates`` the ``label`` of the latest row of ``labels`` (since, label) up to then.

    ``last_day`` is 0 if a label counts from its own date on, and -1 if from the day after. Both sides
    have one row per date at most, so that a window without a key stays small.
    """
    known = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, last_day)
    asked = dates.select(F.unix_date(date).alias("day"), F.lit(None).cast("string").alias("label")).distinct()
    return (labels.select(F.unix_date("since").alias("day"), "label").unionByName(asked)
            .withColumn("latest", F.last("label", ignorenulls=True).over(known)).where("label IS NULL")
            .select(F.date_from_unix_date("day").alias(date), F.col("latest").alias("label")))


def _of_accepted_sectors(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("sector").isin(*ACCEPTED_SECTORS) & (F.col("returns") > 0))


def backtest_regime_rotation(fact: DataFrame, regimes: DataFrame) -> DataFrame:
    """Per month, the sector that did best in earlier months of the prevailing regime.

    The prevailing regime is that of the last classified month before. ``score`` is the sector's mean return
    in earlier months of that regime, so no later row can change a choice; ``sector_return`` is
    what it then returned, next to the mean of all sectors.
    """
    held = _of_accepted_sectors(_sums(
        fact.where("is_weekday AND economic_regime IS NOT NULL"), _MONTH, "economic_regime", "sector"))
    signals = _latest_labels(regimes.selectExpr("month AS since", "economic_regime AS label"), held, "month",
                             -1).withColumnRenamed("label", "signal_regime")
    past = held.select(F.col("month").alias("earlier"), F.col("economic_regime").alias("signal_regime"),
                       "sector", "units", "returns")
    scores = (signals.join(past, "signal_regime").where("earlier < month").groupBy("month", "sector")
              .agg(F.sum("units").alias("units"), F.sum("returns").alias("returns"))
              .select("month", "sector", _mean().alias("score")))
    chosen = (scores.groupBy("month").agg(F.min(F.struct(-F.col("score"), "sector", "score")).alias("best"))
              .select("month", "best.sector", "best.score"))
    markets = held.groupBy("month").agg(F.sum("units").alias("units"), F.sum("returns").alias("returns"))
    return (signals.join(markets.select("month", _mean().alias("market_return")), "month")
            .join(chosen, "month", "left")
            .join(held.select("month", "sector", _mean().alias("sector_return")), ["month", "sector"], "left")
            .select("month", "signal_regime", "sector", "score", "sector_return", "market_return",
                    (F.col("sector_return") - F.col("market_return")).alias("excess_return")))


def sector_macro_sensitivity(fact: DataFrame, regimes: DataFrame, least_months: int = 24) -> DataFrame:
    """Per sector, least squares of its monthly return on the month's changes of three macro measures.

    Variances and covariances merge across partitions, and elimination solves for the effects. Coefficients
    are NULL with fewer than ``least_months`` months, where they are not unique or where all returns
    are equal.
    """
    order = Window.orderBy("month")  # one row per month
    changes = regimes.select("month", *((F.col(name) - F.lag(name).over(order)).alias(name)
                                        for name in DRIVERS)).dropna()
    months = (_of_accepted_sectors(_sums(fact.where("is_weekday"), _MONTH, "sector"))
              .select("month", "sector", _mean().alias("result")).join(changes, "month"))
    measures = [*DRIVERS, "result"]
    left = {(a, b): f"{a}_{b}" for i, a in enumerate(measures) for b in measures[i:]}
    moments = months.groupBy("sector").agg(
        F.count("*").alias("months"), (F.min("result") < F.max("result")).alias("varied"),
        *(F.covar_pop(a, b).alias(name) for (a, b), name in left.items()),
        *(F.avg(name).alias(f"mean_{name}") for name in measures))
    steps = []
    for i, a in enumerate(DRIVERS):  # take each driver's share out of all later covariances
        for b, c in [pair for pair in left if measures.index(pair[0]) > i]:
            steps.append(f"{left[b, c]} - try_divide({left[a, b]} * {left[a, c]}, {left[a, a]}) "
                         f"AS {b}_{c}_{i}")
            left[b, c] = f"{b}_{c}_{i}"
    for i, a in reversed(list(enumerate(DRIVERS))):
        known = "".join(f" - {left[a, b]} * {DRIVERS[b]}_" for b in measures[i + 1:-1])
        steps.append(f"try_divide({left[a, 'result']}{known}, {left[a, a]}) AS {DRIVERS[a]}_")
    unique = [f"{left[a, a]} > {OWN_SHARE} * ({a}_{a} + mean_{a} * mean_{a})" for a in DRIVERS]
    solved = {
        "intercept": "mean_result" + "".join(f" - {e}_ * mean_{a}" for a, e in DRIVERS.items()),
        **{effect: f"{effect}_" for effect in DRIVERS.values()},
        "r_squared": f"1 - try_divide({left['result', 'result']}, result_result)",
    }
    valid = " AND ".join([f"months >= {least_months}", "varied", *unique])
    return moments.selectExpr("*", *steps).selectExpr(
        "sector", "months", *(f"CASE WHEN {valid} THEN {value} END AS {name}"
                              for name, value in solved.items()))


def sector_correlation_by_regime(fact: DataFrame) -> DataFrame:
    """Per regime, how the mean daily returns of each two sectors correlate on the dates they share."""
    days = _of_accepted_sectors(_sums(
        fact.where("is_weekday AND economic_regime IS NOT NULL"), "price_date", "economic_regime", "sector"))
    # One row per date, with a value for each sector at most.
    dates = days.groupBy("price_date", "economic_regime").agg(
        F.sort_array(F.collect_list(F.struct("sector", _mean().alias("value")))).alias("sectors"))
    pairs = dates.selectExpr("economic_regime", "sectors", "explode(sectors) AS a").selectExpr(
        "economic_regime", "a", "explode(filter(sectors, s -> s.sector > a.sector)) AS b")
    varied = "min(a.value) < max(a.value) AND min(b.value) < max(b.value)"
    # Unlike corr(), this does not divide by zero where a sector's values are all equal.
    related = "try_divide(covar_pop(a.value, b.value), stddev_pop(a.value) * stddev_pop(b.value))"
    return pairs.groupBy("economic_regime", F.expr("a.sector AS sector_a"),
                         F.expr("b.sector AS sector_b")).agg(
        F.expr("count(1) AS days"),
        F.expr(f"CASE WHEN {varied} THEN greatest(-1D, least(1D, {related})) END "
               "AS correlation"))


def regime_effect_significance(fact: DataFrame) -> DataFrame:
    """Per sector, how much of the variance of its monthly returns lies between regimes, and by what chance.

    ``p_value`` is the share of all rotations of the regimes against the returns that explain at least as
    much. Rotating keeps spells whole, which shuffled months would not. A sector has one row per month
    of the calendar at most, so its rotations are few.
    """
    sector = Window.partitionBy("sector")
    months = (_of_accepted_sectors(_sums(
        fact.where("is_weekday AND economic_regime IS NOT NULL"), _MONTH, "economic_regime", "sector"))
        .withColumn("value", _mean())
        .select("sector", "economic_regime",
                (F.row_number().over(sector.orderBy("month")) - 1).alias("place"),
                F.count("*").over(sector).alias("months"),
                (F.min("value").over(sector) < F.max("value").over(sector)).alias("varied"),
                (F.col("value") - F.avg("value").over(sector)).alias("deviation")))
    turned = months.selectExpr("sector", "economic_regime", "place AS at", "months",
                               "explode(sequence(0L, months - 1)) AS turn").selectExpr(
        "sector", "economic_regime", "turn", "(at + turn) % months AS place")
    groups = (turned.join(months.drop("economic_regime"), ["sector", "place"])
               .groupBy("sector", "turn", "economic_regime", "months", "varied")
               .agg(F.expr("sum(deviation) * avg(deviation) AS explained"),
                    F.expr("sum(deviation * deviation) AS total")))
    effects = (groups.groupBy("sector", "months", "varied", "turn")
               .agg(F.expr("CASE WHEN varied THEN try_divide(sum(explained), sum(total)) END AS effect")))
    return (effects.withColumn("actual", F.max(F.expr("CASE WHEN turn = 0 THEN effect END")).over(sector))
            .groupBy("sector", "months", F.col("actual").alias("effect"))
            .agg(F.expr(f"avg(CAST(effect >= actual - {SAME_EFFECT} AS INT)) AS p_value")))


def restated_regime_returns(earlier: DataFrame, later: DataFrame, regimes_then: DataFrame,
                            regimes_now: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Sector returns per regime as reported at a past time and now, with the difference.

    ``earlier`` and ``later`` are the fact over the bars loaded before and since that time; both versions
    come from their monthly sums, and each classifies the months by its own macro figures.
    """
    old = _sums(earlier.where("is_weekday"), _MONTH, "sector")
    both = old.unionByName(_sums(later.where("is_weekday"), _MONTH, "sector"))
    annual = _annual(settings)

    def report(sums: DataFrame, regimes: DataFrame, version: str) -> DataFrame:
        return (sums.join(regimes.select("month", "economic_regime"), "month")
                .groupBy("economic_regime", "sector")
                .agg(annual.alias("annual"), F.sum("days").alias("days"))
                .withColumn("version", F.lit(version)))

    def of(column: str, version: str) -> Column:
        return F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{column}_{version}")

    return (report(old, regimes_then, "then").unionByName(report(both, regimes_now, "now"))
            .groupBy("economic_regime", "sector")
            .agg(*(of(column, version) for column in ("annual", "days") for version in ("then", "now")))
            .selectExpr("economic_regime", "sector", "annual_then AS return_then", "annual_now AS return_now",
                        "round(annual_now - annual_then, 2) AS return_change", "days_then", "days_now"))


def known_regimes(staged_macro: DataFrame, first_load: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The regime that the latest classified month seemed to be in, from each date (``since``) on.

    A macro figure is known from the day after its load. The first load (one row, ``ingested_at``) brought
    in the past, so its figures count from the second month after their own. Loads that repeat what
    was known add nothing, so only revisions and new months are classified again.
    """
    month = "trunc(indicator_date, 'month')"
    since = F.expr(f"CASE WHEN ingested_at = first_at THEN add_months({month}, 2) "
                   "ELSE date_add(to_date(ingested_at), 1) END").alias("since")
    earlier = (Window.partitionBy("series_id", "month").orderBy("since")
               .rowsBetween(Window.unboundedPreceding, -1))
    news = (staged_macro.join(F.broadcast(first_load.selectExpr("ingested_at AS first_at")))  # one row
            .groupBy("series_id", F.expr(month).alias("month"), since)
            .agg(F.max("indicator_value").alias("indicator_value"))
            .withColumn("held", F.max("indicator_value").over(earlier))
            .where("held IS NULL OR indicator_value > held"))
    versions = news.select(F.col("since").alias("version")).distinct()
    seen = versions.join(news, F.col("since") <= F.col("version")).selectExpr(
        "version", "series_id", "month AS indicator_date", "indicator_value")
    panel = marts.macro_monthly_panel(seen, "version")
    return (marts.dim_economic_regime_from_panel(panel, settings, "version")
            .groupBy(F.col("version").alias("since")).agg(F.max_by("economic_regime", "month").alias("label")))


def regime_returns_without_hindsight(fact: DataFrame, known: DataFrame,
                                     settings: Settings = DEFAULT) -> DataFrame:
    """Sector returns by the regime known on each trade date (see ``known_regimes``).

    ``agreeing_days`` counts the rows that the final figures put in the same regime.
    """
    days = _sums(fact.where("weekday(price_date) < 5"), "price_date", "economic_regime", "sector")
    labels = _latest_labels(known, days, "price_date", 0).withColumnRenamed("label", "known_regime")
    return (days.join(labels.where("known_regime IS NOT NULL"), "price_date")
            .groupBy("known_regime", "sector").agg(
                _annual(settings).alias("annualized_return"), F.sum("days").alias("trading_days"),
                F.expr("coalesce(sum(days) FILTER (WHERE economic_regime = known_regime), 0L) "
                       "AS agreeing_days")))


# DuckDB statements for the same results, used to check the Spark results.
_SECTORS_SQL = ", ".join(f"'{sector}'" for sector in ACCEPTED_SECTORS)
_INPUT_SQL = f"""
input AS (
  SELECT price_date, date_trunc('month', price_date)::DATE AS month, economic_regime, sector,
         daily_return_pct AS r
  FROM fct_stock_performance
  WHERE is_weekday AND daily_return_pct IS NOT NULL AND sector IN ({_SECTORS_SQL}))"""

BACKTEST_REGIME_ROTATION_SQL = with_warehouse(f""", {_INPUT_SQL.strip()},
used AS (SELECT * FROM input WHERE economic_regime IS NOT NULL),
months AS (
  SELECT month, avg(r) AS market_return,
         (SELECT max_by(d.economic_regime, d.month) FROM dim_economic_regime d
          WHERE d.month < used.month) AS signal_regime
  FROM used GROUP BY month),
scores AS (
  SELECT m.month, u.sector, avg(u.r) AS score
  FROM months m JOIN used u ON u.economic_regime = m.signal_regime AND u.month < m.month
  GROUP BY m.month, u.sector),
best AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY month ORDER BY score DESC, sector) = 1),
held AS (SELECT month, sector, avg(r) AS sector_return FROM used GROUP BY month, sector)
SELECT m.month, m.signal_regime, b.sector, b.score, h.sector_return, m.market_return,
       h.sector_return - m.market_return AS excess_return
FROM months m LEFT JOIN best b ON b.month = m.month
LEFT JOIN held h ON h.month = m.month AND h.sector = b.sector""")

SECTOR_CORRELATION_BY_REGIME_SQL = with_warehouse(f""", {_INPUT_SQL.strip()},
days AS (SELECT price_date, economic_regime, sector, avg(r) AS v FROM input
         WHERE economic_regime IS NOT NULL GROUP BY ALL)
SELECT a.economic_regime, a.sector AS sector_a, b.sector AS sector_b, count(*) AS days,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM days a JOIN days b USING (price_date) WHERE a.sector < b.sector GROUP BY ALL""")

REGIME_EFFECT_SIGNIFICANCE_SQL = with_warehouse(f""", {_INPUT_SQL.strip()},
months AS (
  SELECT sector, economic_regime AS regime, avg(r) AS v,
         row_number() OVER (PARTITION BY sector ORDER BY month) - 1 AS i,
         count(*) OVER (PARTITION BY sector) AS n
  FROM input WHERE economic_regime IS NOT NULL GROUP BY sector, month, economic_regime),
overall AS (
  SELECT sector, avg(v) AS m, sum((v - (SELECT avg(v) FROM months o WHERE o.sector = months.sector)) ** 2) AS total,
         min(v) < max(v) AS varied FROM months GROUP BY sector),
groups AS (
  SELECT a.sector, a.n, (b.i - a.i + a.n) % a.n AS turn, a.regime, avg(b.v) AS g, count(*) AS size
  FROM months a JOIN months b ON a.sector = b.sector GROUP BY ALL),
effects AS (
  SELECT sector, n, turn, CASE WHEN varied THEN sum(size * (g - m) ** 2) / any_value(total) END AS effect
  FROM groups JOIN overall USING (sector) GROUP BY sector, n, turn, varied)
SELECT a.sector, a.n AS months, a.effect, avg((e.effect >= a.effect - 1e-9)::INT) AS p_value
FROM effects a JOIN effects e ON e.sector = a.sector WHERE a.turn = 0 GROUP BY ALL""")
