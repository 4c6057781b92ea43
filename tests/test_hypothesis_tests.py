import math
import os

import numpy as np
import pandas as pd
import pytest

from tillwise.functions import distributions as dist
from tillwise.plans import hypothesis


def test_distribution_tails():
    assert abs(dist.t_upper(2.0, 10) - 0.036694017385370) < 1e-10
    assert abs(dist.t_two_sided(2.228138851986274, 10) - 0.05) < 1e-9
    assert abs(dist.normal_upper(1.959963984540054) - 0.025) < 1e-12
    assert abs(dist.f_upper(4.964602743730711, 1, 10) - 0.05) < 1e-9
    assert abs(dist.t_upper(-1.0, 5) - (1 - dist.t_upper(1.0, 5))) < 1e-12


@pytest.mark.parametrize("sign, p_value", [(1, 0.0), (-1, 1.0)])
def test_spearman_of_a_perfect_order(spark, sign, p_value):
    rows = [(i, float(i), float(sign * i)) for i in range(8)]
    sp = hypothesis.spearman_income(spark.createDataFrame(rows, "customer_id long, customer_income double, monetary double")).first()
    assert abs(sp.rho - sign) < 1e-12 and sp.p_value == pytest.approx(p_value, abs=1e-12)
    assert sp.statistic * sign > 1e6


@pytest.fixture(scope="module")
def income(spark, data_dir):
    from tillwise import api

    return api.customer_income(spark, os.path.join(data_dir, "sf0.001")).toPandas()


def test_tests_match_numpy(spark, income):
    df = spark.createDataFrame(income)
    n = len(income)
    rx, ry = income.customer_income.rank(), income.monetary.rank()
    rho = np.corrcoef(rx, ry)[0, 1]
    sp = hypothesis.spearman_income(df).collect()[0]
    assert abs(sp.rho - rho) < 1e-9 and sp.n == n
    assert abs(sp.statistic - rho * math.sqrt((n - 2) / (1 - rho**2))) < 1e-6

    q25, q75 = np.percentile(income.customer_income, [25, 75])
    groups = income[(income.customer_income <= q25) | (income.customer_income >= q75)].copy()
    groups["income_group"] = np.where(groups.customer_income >= q75, "High", "Low")
    got_groups = hypothesis.income_quartile_groups(df).toPandas()
    assert len(got_groups) == len(groups) and abs(got_groups.q25.iloc[0] - q25) < 1e-9

    hi = groups[groups.income_group == "High"].monetary_log.dropna()
    lo = groups[groups.income_group == "Low"].monetary_log.dropna()
    we = hypothesis.welch_income(spark.createDataFrame(groups)).collect()[0]
    se = math.sqrt(hi.var() / len(hi) + lo.var() / len(lo))
    assert abs(we.statistic - (hi.mean() - lo.mean()) / se) < 1e-9

    ranks = groups.monetary.rank()
    n_h, n_l = (groups.income_group == "High").sum(), (groups.income_group == "Low").sum()
    w = ranks[groups.income_group == "High"].sum() - n_h * (n_h + 1) / 2
    rs = hypothesis.ranksum_income(spark.createDataFrame(groups)).collect()[0]
    assert abs(rs.statistic - w) < 1e-6 and (rs.n_high, rs.n_low) == (n_h, n_l)


def test_ols_matches_least_squares(spark, income):
    df = spark.createDataFrame(income)
    data = income.dropna(subset=["monetary_log"])
    x = np.column_stack([np.ones(len(data)), data.customer_income, np.log1p(data.frequency)])
    y = data.monetary_log.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - 3)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    got = {r.term: r for r in hypothesis.ols_table(df, "income_freq").collect()}
    for i, term in enumerate(["(Intercept)", "customer_income", "log1p(frequency)"]):
        assert abs(got[term].estimate - beta[i]) < 1e-6 * max(1, abs(beta[i]))
        assert abs(got[term].std_error - se[i]) < 1e-6 * max(1e-12, se[i]) + 1e-12
    summary = {r.model: r for r in hypothesis.ols_model_summary(df).collect()}
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert abs(summary["income_freq"].r_squared - r2) < 1e-9
    assert abs(summary["income_freq"].resid_median - np.median(resid)) < 1e-9
