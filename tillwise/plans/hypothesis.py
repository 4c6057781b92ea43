"""Does income go with spend? Five tests over a per-customer income table.

Every statistic is aggregated on Spark (sums, counts, moments, exact ranks and
quantiles) into a handful of numbers; only those numbers reach the driver, where
they become p-values.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.distributions import f_upper, normal_upper, t_two_sided, t_upper
from tillwise.functions.money import money_total
from tillwise.operators.ranking import group_quantiles, quantiles, value_ranks
from tillwise.plans.rfm import rfm_base

HIGH = "High"
LOW = "Low"


def _log_spend(c):
    return F.when(c > -1, F.log1p(c))


def customer_income(purchases: DataFrame) -> DataFrame:
    """Per customer: spend, purchases, median reported income and log spend.

    Customers without a finite median income are left out. The median is exact and is
    computed from (customer, income) counts in one global order, so one very large
    customer does not land in a single task.
    """
    base = rfm_base(purchases)
    spend = base.groupBy("customer_id").agg(
        money_total().alias("monetary"), F.count(F.lit(1)).alias("frequency")
    )
    finite_income = base.where(~F.isnan("customer_income") & (F.abs("customer_income") < float("inf")))
    medians = group_quantiles(finite_income, ["customer_id"], "customer_income", [0.5], ["customer_income"])
    joined = spend.join(medians, "customer_id")
    return joined.where(F.col("customer_income").isNotNull()).select(
        "customer_id", "monetary", "frequency", "customer_income", _log_spend(F.col("monetary")).alias("monetary_log")
    )


def income_quartile_groups(income: DataFrame) -> DataFrame:
    """Bottom and top income quartile of customers (exact, interpolated cut points)."""
    q25, q75 = quantiles(income, "customer_income", [0.25, 0.75])
    if q25 is None:
        q25 = q75 = float("nan")
    kept = income.where((F.col("customer_income") <= q25) | (F.col("customer_income") >= q75))
    return kept.select(
        "customer_id",
        "customer_income",
        "monetary",
        "monetary_log",
        F.when(F.col("customer_income") >= q75, F.lit(HIGH)).otherwise(F.lit(LOW)).alias("income_group"),
        F.lit(q25).alias("q25"),
        F.lit(q75).alias("q75"),
    )


def income_quartiles_approx(income: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartile cut points from a quantile sketch (rank error about n / accuracy) and the
    exact group sizes they induce; one pass for the sketch, one for the counts."""
    cuts = income.agg(F.percentile_approx("customer_income", [0.25, 0.75], accuracy)).collect()[0][0] or [None, None]
    q25, q75 = F.lit(cuts[0]).cast("double"), F.lit(cuts[1]).cast("double")
    x = F.col("customer_income")
    return income.agg(
        F.count(F.lit(1)).alias("n"),
        q25.alias("q25"),
        q75.alias("q75"),
        F.count_if((x <= q25) & (x < q75)).alias("n_low"),
        F.count_if(x >= q75).alias("n_high"),
    )


def winsorised_monetary(income: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Spend clipped to its 1st and 99th percentiles (exact, interpolated)."""
    q_lo, q_hi = quantiles(income, "monetary", [low, high])
    clipped = F.least(F.greatest(F.col("monetary"), F.lit(q_lo)), F.lit(q_hi))
    return income.select(
        "customer_id", "monetary", clipped.alias("monetary_w"), _log_spend(clipped).alias("monetary_w_log")
    )


def _one_row(spark: SparkSession, schema: str, values: dict) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(values[n] for n in names)], schema)


def _nan_to_none(x):
    return None if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))) else x


def spearman_income(income: DataFrame) -> DataFrame:
    """One-sided Spearman correlation of median income and spend (average ranks for ties)."""
    ranked = income.select("customer_income", "monetary")
    r_inc = value_ranks(ranked, "customer_income", "_ri").drop("_ties")
    r_mon = value_ranks(ranked, "monetary", "_rm").drop("_ties")
    both = ranked.join(r_inc, "customer_income").join(r_mon, "monetary")
    row = both.agg(F.count(F.lit(1)).alias("n"), F.corr("_ri", "_rm").alias("rho")).collect()[0]
    n, rho = row["n"], row["rho"]
    stat = None
    if rho is not None and n > 2:
        stat = math.copysign(math.inf, rho) if abs(rho) >= 1 else rho * math.sqrt((n - 2) / (1 - rho * rho))
    p = None
    if stat is not None:
        p = t_upper(stat, n - 2) if math.isfinite(stat) else float(stat < 0)
    return _one_row(
        income.sparkSession,
        "n bigint, rho double, statistic double, p_value double",
        {"n": n, "rho": rho, "statistic": stat, "p_value": p},
    )


def _group_moments(groups: DataFrame, value: str) -> dict:
    rows = (
        groups.where(F.col(value).isNotNull() & ~F.isnan(value))
        .groupBy("income_group")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))
        .collect()
    )
    return {r["income_group"]: r for r in rows}


def welch_income(groups: DataFrame) -> DataFrame:
    """Welch two-sample t-test of log spend, High > Low."""
    m = _group_moments(groups, "monetary_log")
    hi, lo = m.get(HIGH), m.get(LOW)
    n_h, n_l = (hi["n"] if hi else 0), (lo["n"] if lo else 0)
    mean_h, mean_l = (hi["mean"] if hi else None), (lo["mean"] if lo else None)
    est = se = stat = df = p = None
    if hi and lo and n_h > 1 and n_l > 1:
        a, b = hi["var"] / n_h, lo["var"] / n_l
        est = mean_h - mean_l
        se = math.sqrt(a + b)
        if se > 0:
            stat = est / se
            df = (a + b) ** 2 / (a * a / (n_h - 1) + b * b / (n_l - 1))
            p = t_upper(stat, df)
    return _one_row(
        groups.sparkSession,
        "n_high bigint, n_low bigint, mean_high double, mean_low double, estimate double, "
        "std_error double, statistic double, df double, p_value double",
        {
            "n_high": n_h,
            "n_low": n_l,
            "mean_high": mean_h,
            "mean_low": mean_l,
            "estimate": est,
            "std_error": se,
            "statistic": stat,
            "df": df,
            "p_value": p,
        },
    )


def ranksum_income(groups: DataFrame) -> DataFrame:
    """Wilcoxon rank-sum test of spend, High > Low, normal approximation with tie and
    continuity correction."""
    vals = groups.select("income_group", "monetary")
    ranks = value_ranks(vals, "monetary", "_r")
    ties = ranks.agg(F.sum(F.pow(F.col("_ties").cast("double"), 3) - F.col("_ties")).alias("tie_term"))
    tie_term = ties.collect()[0]["tie_term"] or 0.0
    joined = vals.join(ranks.drop("_ties"), "monetary")
    row = joined.agg(
        F.count_if(F.col("income_group") == HIGH).alias("n_high"),
        F.count_if(F.col("income_group") == LOW).alias("n_low"),
        F.sum(F.when(F.col("income_group") == HIGH, F.col("_r"))).alias("rank_sum"),
    ).collect()[0]
    n_h, n_l = row["n_high"], row["n_low"]
    w = z = p = None
    if n_h and n_l:
        w = row["rank_sum"] - n_h * (n_h + 1) / 2.0
        big_n = n_h + n_l
        var = n_h * n_l / 12.0 * ((big_n + 1) - tie_term / (big_n * (big_n - 1)))
        if var > 0:
            z = (w - n_h * n_l / 2.0 - 0.5) / math.sqrt(var)
            p = normal_upper(z)
    return _one_row(
        groups.sparkSession,
        "n_high bigint, n_low bigint, statistic double, z double, p_value double",
        {"n_high": n_h, "n_low": n_l, "statistic": w, "z": z, "p_value": p},
    )


OLS_TERMS = {
    "income": ["customer_income"],
    "income_freq": ["customer_income", "log1p(frequency)"],
}


def _design(income: DataFrame) -> DataFrame:
    return income.where(F.col("monetary_log").isNotNull() & ~F.isnan("monetary_log")).select(
        F.col("monetary_log").alias("y"),
        F.col("customer_income").alias("x1"),
        F.log1p(F.col("frequency").cast("double")).alias("x2"),
    )


def _ols_fit(income: DataFrame, model: str) -> dict:
    """Least squares from centred second moments (one aggregation), then residual stats."""
    k = len(OLS_TERMS[model])
    xs = [f"x{i + 1}" for i in range(k)]
    data = _design(income)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my")]
    aggs += [F.avg(x).alias(f"m{x}") for x in xs]
    aggs += [F.covar_samp(a, b).alias(f"c_{a}_{b}") for i, a in enumerate(xs) for b in xs[i:]]
    aggs += [F.covar_samp(x, "y").alias(f"c_{x}_y") for x in xs]
    aggs.append(F.var_samp("y").alias("vy"))
    m = data.agg(*aggs).collect()[0]
    n = m["n"]
    fit = {"model": model, "n": n, "k": k, "terms": ["(Intercept)"] + OLS_TERMS[model], "ok": False}
    if n is None or n <= k + 1:
        return fit
    sxx = np.array([[m[f"c_{min(a, b)}_{max(a, b)}"] or 0.0 for b in xs] for a in xs], dtype=float)
    sxy = np.array([m[f"c_{x}_y"] or 0.0 for x in xs], dtype=float)
    means = np.array([m[f"m{x}"] for x in xs], dtype=float)
    try:
        inv = np.linalg.inv(sxx * (n - 1))
    except np.linalg.LinAlgError:
        return fit
    beta = inv @ (sxy * (n - 1))
    intercept = m["my"] - means @ beta
    resid = F.col("y") - F.lit(float(intercept)) - sum(F.lit(float(b)) * F.col(x) for b, x in zip(beta, xs))
    res = data.select(resid.alias("e"))
    rss_row = res.agg(F.sum(F.col("e") * F.col("e")).alias("rss"), F.min("e").alias("lo"), F.max("e").alias("hi")).collect()[0]
    q1, med, q3 = quantiles(res, "e", [0.25, 0.5, 0.75])
    df_resid = n - k - 1
    rss = rss_row["rss"]
    sigma2 = rss / df_resid
    var_slopes = sigma2 * inv
    var_int = sigma2 * (1.0 / n + means @ inv @ means)
    tss = (m["vy"] or 0.0) * (n - 1)
    r2 = 1 - rss / tss if tss > 0 else None
    fit.update(
        ok=True,
        estimates=[float(intercept)] + [float(b) for b in beta],
        std_errors=[math.sqrt(var_int)] + [math.sqrt(var_slopes[i, i]) for i in range(k)],
        df_resid=df_resid,
        sigma=math.sqrt(sigma2),
        r2=r2,
        adj_r2=(1 - (1 - r2) * (n - 1) / df_resid) if r2 is not None else None,
        f=((tss - rss) / k) / sigma2 if sigma2 > 0 else None,
        resid=[rss_row["lo"], q1, med, q3, rss_row["hi"]],
    )
    return fit


OLS_SCHEMA = "term string, estimate double, std_error double, statistic double, df double, p_value double"


def _coef_rows(fit: dict) -> list[tuple]:
    if not fit["ok"]:
        return [(t, None, None, None, None, None) for t in fit["terms"]]
    rows = []
    for term, est, se in zip(fit["terms"], fit["estimates"], fit["std_errors"]):
        stat = est / se if se > 0 else None
        rows.append((term, est, se, stat, float(fit["df_resid"]), t_two_sided(stat, fit["df_resid"])))
    return rows


def ols_table(income: DataFrame, model: str) -> DataFrame:
    """Coefficients with standard errors and two-sided t tests, one row per term."""
    return income.sparkSession.createDataFrame(_coef_rows(_ols_fit(income, model)), OLS_SCHEMA)


SUMMARY_SCHEMA = (
    "model string, n bigint, r_squared double, adj_r_squared double, sigma double, f_statistic double, "
    "f_df1 int, f_df2 bigint, f_p_value double, resid_min double, resid_q1 double, resid_median double, "
    "resid_q3 double, resid_max double"
)


def ols_model_summary(income: DataFrame) -> DataFrame:
    rows = []
    for model in OLS_TERMS:
        fit = _ols_fit(income, model)
        if not fit["ok"]:
            rows.append((model, fit["n"], *([None] * 12)))
            continue
        k, n = fit["k"], fit["n"]
        rows.append(
            (model, n, fit["r2"], fit["adj_r2"], fit["sigma"], fit["f"], k, n - k - 1,
             f_upper(fit["f"], k, n - k - 1), *fit["resid"])
        )
    return income.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


TIDY_SCHEMA = T.StructType(
    [T.StructField("test", T.StringType())]
    + [T.StructField("term", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ["estimate", "std_error", "statistic", "df", "p_value"]]
    + [T.StructField("alternative", T.StringType())]
)


def hypothesis_tidy(income: DataFrame) -> DataFrame:
    """All five tests in one table: one row per test and term."""
    groups = income_quartile_groups(income)
    sp = spearman_income(income).collect()[0]
    we = welch_income(groups).collect()[0]
    rs = ranksum_income(groups).collect()[0]
    rows = [
        ("spearman", "rho", sp["rho"], None, sp["statistic"], float(sp["n"] - 2), sp["p_value"], "greater"),
        ("welch_t", "High - Low", we["estimate"], we["std_error"], we["statistic"], we["df"], we["p_value"], "greater"),
        ("wilcoxon", "High vs Low", None, None, rs["statistic"], None, rs["p_value"], "greater"),
    ]
    for test, model in (("ols_income", "income"), ("ols_income_freq", "income_freq")):
        for r in _coef_rows(_ols_fit(income, model)):
            rows.append((test, *r, "two.sided"))
    clean = [tuple(_nan_to_none(v) for v in r) for r in rows]
    return income.sparkSession.createDataFrame(clean, TIDY_SCHEMA)
