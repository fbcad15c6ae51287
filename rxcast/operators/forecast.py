"""Monthly revenue series and their forecasts.

Two models share one output shape (``date, forecasted_revenue, lower_bound,
upper_bound`` plus the series keys; history rows and ``periods`` future month starts):

* ``seasonal_linear_forecast`` -- one slope plus a level per calendar month, solved in
  closed form with Catalyst aggregates and joins, so it needs no Python workers.
* ``additive_forecast`` -- piecewise-linear trend with shrunk changepoints plus a
  yearly Fourier season (the trend-plus-season model of Taylor and Letham, 2018),
  fitted per series by penalised least squares inside ``applyInPandas``. Each group
  is one series of at most a few dozen monthly points, so the job scales with the
  number of series and never gathers them on the driver.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxcast.functions import exact_money, month_start
from rxcast.session import ship_code_to_workers

PERIODS = 6
Z95 = 1.96
# Month index origin of the linear model.
ORIGIN = _dt.date(2023, 1, 1)


def monthly_series(mart: DataFrame, keys: Sequence[str] = ("product",),
                   value: str = "total_revenue") -> DataFrame:
    """``(keys, ds, y)``: per month with rows, the exact sum of the mart's rounded totals."""
    keys = list(keys)
    ds = month_start("sale_year", "sale_month").alias("ds")
    out = mart.groupBy(*keys, ds).agg(F.round(F.sum(exact_money(value)), 2).cast("double").alias("y"))
    return out.select(*keys, "ds", "y")


def revenue_series(silver: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys, ds, y)`` straight from silver: exact monthly revenue per series."""
    keys = list(keys)
    ds = month_start("sale_year", "sale_month").alias("ds")
    out = silver.groupBy(*keys, ds).agg(F.round(F.sum(exact_money("revenue")), 2).cast("double").alias("y"))
    return out.select(*keys, "ds", "y")


def select_series(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rows of the named series only; exact, case-sensitive match (pushed to the scan)."""
    return df.where(F.col(key).isin(list(values)))


def distinct_series(mart: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    """The series a forecast covers."""
    return mart.select(*keys).distinct()


def series_lengths(series: DataFrame, keys: Sequence[str] = ("product",)) -> DataFrame:
    keys = list(keys)
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))


def future_months(series: DataFrame, keys: Sequence[str] = ("product",), periods: int = PERIODS) -> DataFrame:
    """The ``periods`` month starts after each series' own last month: ``(keys, ds)``."""
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_k")
    return last.select(*keys, "_last", steps).select(*keys, F.add_months("_last", F.col("_k")).alias("ds"))


def horizon_dates(series: DataFrame, keys: Sequence[str] = ("product",), periods: int = PERIODS) -> DataFrame:
    """Every observed month (``is_future`` false) plus the future month starts (true)."""
    keys = list(keys)
    seen = series.select(*keys, F.col("ds").alias("date"), F.lit(False).alias("is_future"))
    ahead = future_months(series, keys, periods).select(*keys, F.col("ds").alias("date"),
                                                        F.lit(True).alias("is_future"))
    return seen.unionByName(ahead)


def format_forecast(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Output columns in contract order, estimates rounded half to even to 2 places."""
    return df.select(
        F.col("ds").alias("date"),
        F.bround("yhat", 2).alias("forecasted_revenue"),
        F.bround("lo", 2).alias("lower_bound"),
        F.bround("hi", 2).alias("upper_bound"),
        *keys,
    )


# ---------------------------------------------------------------------------
# Closed-form seasonal linear model
# ---------------------------------------------------------------------------

def seasonal_linear_forecast(series: DataFrame, keys: Sequence[str] = ("product",),
                             periods: int = PERIODS, z: float = Z95) -> DataFrame:
    """Least squares ``y = a_month + b t`` per series with normal-theory intervals.

    A series with too few points for a level per month (``n <= M + 1``), or whose
    future months include a calendar month never seen, uses one line ``y = a + b t``.

    Everything is a window over the series keys (or keys and calendar month): the
    future month starts are generated from each series' last row, so the whole model
    runs after a single shuffle on the keys, with no joins.
    """
    keys = list(keys)
    by_key = Window.partitionBy(*keys)
    by_month = Window.partitionBy(*keys, "c")
    last = F.max("ds").over(by_key)
    steps = F.when(F.col("ds") == F.col("_last"), F.sequence(F.lit(0), F.lit(periods))).otherwise(F.array(F.lit(0)))
    rows = (series.select(*keys, "ds", "y").withColumn("_last", last)
            .select(*keys, "y", F.col("ds").alias("_ds0"), F.explode(steps).alias("_k"))
            .select(*keys, F.add_months("_ds0", F.col("_k")).alias("ds"),
                    F.when(F.col("_k") == 0, F.col("y")).alias("y"), (F.col("_k") > 0).alias("_future")))
    t = ((F.year("ds") - ORIGIN.year) * 12 + F.month("ds") - ORIGIN.month).cast("double")
    seen = F.col("y").isNotNull()
    rows = rows.withColumns({"t": t, "c": F.month("ds")})
    rows = rows.withColumns({
        "n": F.count("y").over(by_key),
        "M": F.size(F.collect_set(F.when(seen, F.col("c"))).over(by_key)),
        "tbar": F.avg(F.when(seen, F.col("t"))).over(by_key),
        "ybar": F.avg("y").over(by_key),
    })
    rows = rows.withColumns({
        "n_c": F.count("y").over(by_month),
        "tbar_c": F.avg(F.when(seen, F.col("t"))).over(by_month),
        "ybar_c": F.avg("y").over(by_month),
    })
    unseen = F.max(F.when(F.col("_future") & (F.col("n_c") == 0), F.lit(1))).over(by_key)
    rows = rows.withColumn("seasonal", (F.col("n") > F.col("M") + 1) & unseen.isNull())

    def pick(seasonal_col: str, line_col: str):
        return F.when(F.col("seasonal"), F.col(seasonal_col)).otherwise(F.col(line_col))

    rows = rows.withColumns({
        "_g_n": pick("n_c", "n"), "_g_t": pick("tbar_c", "tbar"), "_g_y": pick("ybar_c", "ybar"),
        "_dof": F.when(F.col("seasonal"), F.col("n") - F.col("M") - 1).otherwise(F.col("n") - 2),
    })
    dt = F.col("t") - F.col("_g_t")
    rows = rows.withColumns({
        "sxx": F.sum(F.when(seen, dt * dt)).over(by_key),
        "sxy": F.sum(F.when(seen, dt * (F.col("y") - F.col("_g_y")))).over(by_key),
    })
    rows = rows.withColumn("b", F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).otherwise(F.lit(0.0)))
    yhat = F.col("_g_y") + F.col("b") * dt
    rows = rows.withColumn("_yhat", yhat)
    rows = rows.withColumn("rss", F.sum(F.when(seen, F.pow(F.col("y") - F.col("_yhat"), 2))).over(by_key))
    s2 = F.when(F.col("_dof") > 0, F.col("rss") / F.col("_dof"))
    lever = F.lit(1.0) + 1.0 / F.col("_g_n") + F.when(
        F.col("sxx") > 0, F.pow(dt, 2) / F.col("sxx")).otherwise(F.lit(0.0))
    half = F.lit(z) * F.sqrt(s2 * lever)
    est = F.when(F.col("n") >= 2, F.col("_yhat"))
    out = rows.select(*keys, "ds", est.alias("yhat"), (est - half).alias("lo"), (est + half).alias("hi"))
    return format_forecast(out, keys)


# ---------------------------------------------------------------------------
# Additive trend + yearly season model, one series per applyInPandas group
# ---------------------------------------------------------------------------

YEAR_DAYS = 365.25


def t_quantile_975(dof: float) -> float:
    """Two-sided 95% Student t quantile: exact for 1 and 2 degrees of freedom, else a
    Cornish-Fisher expansion around the normal quantile (A&S 26.7.5)."""
    if dof <= 1.0:
        return 12.706204736174707
    if dof < 3.0:
        t1, t2 = 12.706204736174707, 4.302652729749464
        if dof <= 2.0:
            w = (1.0 / dof - 0.5) / 0.5
            return t2 + w * (t1 - t2)
        t3 = 3.182446305284263
        w = (1.0 / dof - 1.0 / 3.0) / (0.5 - 1.0 / 3.0)
        return t3 + w * (t2 - t3)
    z = 1.959963984540054
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    v = dof
    return z + g1 / v + g2 / v**2 + g3 / v**3 + g4 / v**4


class AdditiveModel:
    """Trend plus yearly season on one series, with few bends in the trend.

    * trend: intercept, slope and hinge terms at changepoints spread over the first 80% of the
      history. Slope changes have a Laplace prior (scale 0.05 on the scaled series), which keeps
      most of them near zero and lets one real bend be large. It is fitted as a ridge whose
      weights follow from the slope changes of the step before;
    * season: Fourier terms of a 365.25-day period with a wider normal prior;
    * noise: estimated with the effective degrees of freedom of the penalised fit;
    * intervals: the 95% range of ``draws`` seeded futures. Each adds new slope changes, as often
      and as large as the history had them, to the uncertainty of the fit and Student t noise. So
      intervals widen with the horizon.

    Two Fourier pairs by default: on two years of monthly points, held-out months were
    predicted slightly better than with three or four, at the same interval coverage.
    """

    def __init__(self, fourier_order: int = 2, changepoints: int = 25, changepoint_range: float = 0.8,
                 changepoint_scale: float = 0.05, season_scale: float = 0.3, trend_scale: float = 5.0,
                 draws: int = 1000, seed: int = 7):
        self.fourier_order = fourier_order
        self.changepoints = changepoints
        self.changepoint_range = changepoint_range
        self.changepoint_scale = changepoint_scale
        self.season_scale = season_scale
        self.trend_scale = trend_scale
        self.draws = draws
        self.seed = seed

    def _features(self, days: np.ndarray) -> np.ndarray:
        ts = (days - self.t0) / self.span
        cols = [np.ones_like(ts), ts]
        cols += [np.maximum(0.0, ts - s) for s in self.cps]
        for k in range(1, self.order + 1):
            ang = 2.0 * math.pi * k * days / YEAR_DAYS
            cols += [np.sin(ang), np.cos(ang)]
        return np.column_stack(cols)

    def fit(self, days: np.ndarray, y: np.ndarray) -> "AdditiveModel":
        n = len(y)
        self.t0 = float(days.min())
        self.span = float(max(days.max() - days.min(), 1.0))
        self.scale = float(max(np.abs(y).max(), 1e-9))
        ys = y / self.scale
        ts = (days - self.t0) / self.span
        n_cp = min(self.changepoints, max(0, int(math.floor((n - 1) * self.changepoint_range))))
        if n_cp > 0:
            idx = np.linspace(0, math.floor((n - 1) * self.changepoint_range), n_cp + 1).round().astype(int)[1:]
            self.cps = np.unique(np.sort(ts)[idx])
            self.cps = self.cps[(self.cps > 0) & (self.cps < 1)]
        else:
            self.cps = np.array([])
        self.order = min(self.fourier_order, 6)
        X = self._features(days)
        bends = slice(2, 2 + len(self.cps))
        prec = np.concatenate([
            np.full(2, 1.0 / self.trend_scale**2),
            np.full(len(self.cps), 1.0 / self.changepoint_scale**2),
            np.full(2 * self.order, 1.0 / self.season_scale**2),
        ])
        xtx, xty = X.T @ X, X.T @ ys
        unsure = prec.copy()
        sigma2 = max(float(np.var(ys)), 1e-6)
        for _ in range(30):
            Ainv = np.linalg.pinv(xtx + sigma2 * np.diag(prec), hermitian=True)
            beta = Ainv @ xty
            resid = ys - X @ beta
            edf = float(np.trace(X @ Ainv @ X.T))
            self.dof = max(n - edf, 1.0)
            sigma2 = max(float(resid @ resid) / self.dof, 1e-10)
            # A normal prior of this precision touches the Laplace prior at the present value.
            prec[bends] = 1.0 / (self.changepoint_scale * np.maximum(np.abs(beta[bends]), 1e-4))
        # A slope change that was fitted as none is not known to be none: judge the fit's
        # uncertainty under the prior that it began with.
        self.Ainv = np.linalg.pinv(xtx + sigma2 * np.diag(unsure), hermitian=True)
        self.beta, self.sigma2 = beta, sigma2
        return self

    def slope_changes(self) -> list[tuple[float, float]]:
        """(day, change of slope per day) at every changepoint, in the units of the series."""
        changes = self.beta[2 : 2 + len(self.cps)] * self.scale / self.span
        return list(zip((self.t0 + self.cps * self.span).tolist(), changes.tolist(), strict=True))

    def _future_bends(self, ts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """What new slope changes after the history add to the trend at ``ts``, one row per draw."""
        ahead = max(float(ts.max()) - 1.0, 0.0)
        if not len(self.cps) or ahead == 0.0:
            return np.zeros((self.draws, len(ts)))
        size = np.abs(self.beta[2 : 2 + len(self.cps)]).mean() + 1e-8
        count = rng.poisson(len(self.cps) / self.changepoint_range * ahead, self.draws)
        bend = 1.0 + rng.random((self.draws, max(int(count.max()), 1))) * ahead
        change = np.where(np.arange(bend.shape[1]) < count[:, None], rng.laplace(0.0, size, bend.shape), 0.0)
        return np.stack([(np.maximum(t - bend, 0.0) * change).sum(axis=1) for t in ts], axis=1)

    def predict(self, days: np.ndarray):
        """(estimate, lower, upper) at ``days``; the same fit always gives the same bounds."""
        X = self._features(days)
        est = X @ self.beta
        rng = np.random.default_rng(self.seed)
        fit_sd = np.sqrt(np.maximum(self.sigma2 * np.einsum("ij,jk,ik->i", X, self.Ainv, X), 0.0))
        sd = np.sqrt(self.sigma2 + fit_sd**2)
        # Even quantiles of one symmetric noise term, in random order: less ragged than free draws.
        noise = np.sort(rng.standard_t(self.dof, self.draws))
        noise *= t_quantile_975(self.dof) / max(np.quantile(np.abs(noise), 0.95), 1e-9)
        off = self._future_bends((days - self.t0) / self.span, rng) + np.outer(rng.permutation(noise), sd)
        half = np.quantile(np.abs(off), 0.95, axis=0)
        return est * self.scale, (est - half) * self.scale, (est + half) * self.scale

    def components(self, days: np.ndarray):
        """(trend, lower, upper, season) at ``days``: trend and season add up to the estimate.

        The bounds hold for the trend if its slope may change again; up to the end of the history
        both equal the trend.
        """
        X, split = self._features(days), 2 + len(self.cps)
        trend, season = X[:, :split] @ self.beta[:split], X[:, split:] @ self.beta[split:]
        off = self._future_bends((days - self.t0) / self.span, np.random.default_rng(self.seed))
        half = np.quantile(np.abs(off), 0.95, axis=0)
        return trend * self.scale, (trend - half) * self.scale, (trend + half) * self.scale, season * self.scale


def spread(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition series rows by key over the cluster's cores.

    Series tables are small in bytes but each series costs a model fit, so adaptive
    execution would merge them into a few tasks; an explicit partition count keeps
    the fits spread, and satisfies the grouped map's distribution (no extra shuffle).
    """
    n = max(series.sparkSession.sparkContext.defaultParallelism * 2, 1)
    return series.repartition(n, *keys)


def _day_numbers(ds: pd.Series) -> np.ndarray:
    return (pd.to_datetime(ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)


def _month_starts_after(last: _dt.date, periods: int) -> list[_dt.date]:
    out = []
    y, m = last.year, last.month
    for _ in range(periods):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(_dt.date(y, m, 1))
    return out


def fit_predict(ds_train: pd.Series, y_train: np.ndarray, ds_out: pd.Series,
                model: AdditiveModel | None = None, least: int = 2):
    """Fit on one series and predict at ``ds_out``; null estimates below ``least`` points."""
    n = len(y_train)
    m = len(ds_out)
    if n < least:
        nan = np.full(m, np.nan)
        return nan, nan, nan
    try:
        fitted = (model or AdditiveModel()).fit(_day_numbers(ds_train), np.asarray(y_train, dtype=float))
        est, lo, hi = fitted.predict(_day_numbers(ds_out))
        return est, np.minimum(lo, est), np.maximum(hi, est)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        nan = np.full(m, np.nan)
        return nan, nan, nan


def additive_forecast(series: DataFrame, keys: Sequence[str] = ("product",), periods: int = PERIODS,
                      model: AdditiveModel | None = None, least: int = 2) -> DataFrame:
    """Forecast every series ``periods`` months past its own last month (grouped map).

    Series of fewer than ``least`` points have null estimates.
    """
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    out_schema = T.StructType([
        T.StructField("ds", T.DateType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
    ] + [T.StructField(f.name, f.dataType) for f in key_fields])
    proto = model or AdditiveModel()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds_hist = pd.to_datetime(pdf["ds"]).dt.date
        ds_all = list(ds_hist) + _month_starts_after(max(ds_hist), periods)
        ds_all = pd.Series(ds_all)
        est, lo, hi = fit_predict(ds_hist, pdf["y"].to_numpy(), ds_all, proto, least)
        out = pd.DataFrame({"ds": ds_all, "yhat": est, "lo": lo, "hi": hi})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out

    ship_code_to_workers()
    fitted = spread(series.select(*keys, "ds", "y"), keys).groupBy(*keys).applyInPandas(per_series, out_schema)
    return format_forecast(fitted, keys)


def forecast_components(series: DataFrame, keys: Sequence[str] = ("product",), periods: int = PERIODS,
                        model: AdditiveModel | None = None, least: int = 2) -> DataFrame:
    """The forecast of :func:`additive_forecast` as trend, with its 95% interval, and yearly season.

    Same rows and dates; series of fewer than ``least`` points have null components.
    """
    keys, parts = list(keys), ["trend", "trend_lower", "trend_upper", "season"]
    out_schema = T.StructType([T.StructField("date", T.DateType())] + [T.StructField(c, T.DoubleType()) for c in parts]
                              + [f for f in series.schema.fields if f.name in keys])
    proto = model or AdditiveModel()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        months = list(pd.to_datetime(pdf["ds"]).dt.date)
        dates = pd.Series(months + _month_starts_after(months[-1], periods))
        out = pd.DataFrame({"date": dates} | {c: np.nan for c in parts})
        if len(pdf) >= least:
            fitted = proto.fit(_day_numbers(pdf["ds"]), pdf["y"].to_numpy(dtype=float))
            out[parts] = np.column_stack(fitted.components(_day_numbers(dates)))
        return out.assign(**{k: pdf[k].iloc[0] for k in keys})

    ship_code_to_workers()
    fitted = spread(series.select(*keys, "ds", "y"), keys).groupBy(*keys).applyInPandas(per_series, out_schema)
    return fitted.select("date", *[F.bround(c, 2).alias(c) for c in parts], *keys)


def backtest(series: DataFrame, keys: Sequence[str] = ("product",), holdout: int = 6,
             min_points: int = 8, model: AdditiveModel | None = None) -> DataFrame:
    """Hold out each series' last ``holdout`` points, refit on the rest and score the holdout."""
    keys = list(keys)
    key_fields = [f for f in series.schema.fields if f.name in keys]
    out_schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + [
        T.StructField("test_points", T.IntegerType()), T.StructField("mape", T.DoubleType()),
        T.StructField("coverage", T.DoubleType()), T.StructField("mean_width", T.DoubleType()),
    ])
    proto = model or AdditiveModel()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        train, test = pdf.iloc[:-holdout], pdf.iloc[-holdout:]
        est, lo, hi = fit_predict(train["ds"], train["y"].to_numpy(), test["ds"], proto)
        actual = test["y"].to_numpy(dtype=float)
        nz = actual != 0
        mape = float(np.mean(np.abs(actual[nz] - est[nz]) / np.abs(actual[nz]))) if nz.any() else np.nan
        covered = float(np.mean((actual >= lo) & (actual <= hi)))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(test_points=len(test), mape=mape, coverage=covered, mean_width=float(np.mean(hi - lo)))
        return pd.DataFrame([row])

    ship_code_to_workers()
    counted = series.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    eligible = counted.where(F.col("_n") >= min_points).select(*keys, "ds", "y")
    return spread(eligible, keys).groupBy(*keys).applyInPandas(per_series, out_schema)
