import math

import numpy as np
import pytest

from driftline.plans import stats
from driftline.plans.prices import MERGED_PRICES_SQL
from driftline.schema import MEASURES
from tests.oracle import assert_same, data_dir, duck

KEYED = [
    (stats.price_autocorrelation, stats.ACF_SQL, ["market_id", "lag"]),
    (stats.price_seasonal_decomposition, stats.SEASONAL_SQL, ["market_id", "date"]),
    (stats.price_shock_intervals, stats.SHOCK_SQL, ["market_id", "start_date"]),
    (stats.seasonal_profile, stats.SEASONAL_PROFILE_SQL, ["market_id", "period_type", "period"]),
    (stats.missing_summary, stats.MISSING_SUMMARY_SQL, ["column_name"]),
    (stats.outlier_bounds, stats.OUTLIER_SQL, ["market_id", "measure"]),
    (stats.distribution_moments, stats.MOMENTS_SQL, ["market_id", "measure"]),
    (stats.stationarity_check, stats.STATIONARITY_SQL, ["market_id"]),
    (stats.class_balance, stats.CLASS_BALANCE_SQL, ["market_id", "horizon"]),
    (stats.data_profile, stats.DATA_PROFILE_SQL, ["market_id"]),
    (stats.yearly_coverage, stats.YEARLY_COVERAGE_SQL, ["year", "feature_name"]),
    (stats.missing_pattern_matrix, stats.MISSING_PATTERN_SQL, ["month", "feature_name"]),
    (stats.mutual_information, stats.MUTUAL_INFORMATION_SQL, ["feature"]),
    (stats.spearman_correlation, stats.SPEARMAN_SQL, ["market_id", "var_a", "var_b"]),
    (stats.lag_correlation, stats.LAG_CORRELATION_SQL, ["market_id", "feature_name", "lag"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    assert_same(query(spark, root), duck(root, sql), key, rel=1e-7, abs_=1e-9)


def durbin_levinson(rho):
    out, phi = [], []
    for k in range(1, len(rho) + 1):
        num = rho[k - 1] - sum(phi[j] * rho[k - 2 - j] for j in range(k - 1))
        den = 1 - sum(phi[j] * rho[j] for j in range(k - 1))
        if rho[k - 1] is None or den == 0:
            return out + [None] * (len(rho) - len(out))
        kk = num / den
        phi = [phi[j] - kk * phi[k - 2 - j] for j in range(k - 1)] + [kk]
        out.append(kk)
    return out


def test_pacf_matches_recursion(spark):
    root = data_dir("sf0.01")
    acf = stats.price_autocorrelation(spark, root).orderBy("market_id", "lag").collect()
    pacf = {(r.market_id, r.lag): r.pacf for r in stats.price_partial_autocorrelation(spark, root).collect()}
    by_market = {}
    for r in acf:
        by_market.setdefault(r.market_id, []).append(r.acf)
    assert len(pacf) == len(acf)
    for m, rho in by_market.items():
        for k, v in enumerate(durbin_levinson(rho), start=1):
            assert pacf[(m, k)] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_variance_inflation_matches_least_squares(spark):
    root = data_dir("sf0.01")
    p = duck(root, MERGED_PRICES_SQL).dropna(subset=MEASURES)
    got = {(r.market_id, r.measure): r for r in stats.variance_inflation(spark, root).collect()}
    for m, g in p.groupby("market_id"):
        x = g[MEASURES].to_numpy(dtype=float)
        for j, name in enumerate(MEASURES):
            y = x[:, j]
            a = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
            coef, *_ = np.linalg.lstsq(a, y, rcond=None)
            r2 = 1 - ((y - a @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            row = got[(m, name)]
            assert row.n == len(x)
            if len(x) > 10 and r2 < 1 - 1e-9:
                assert row.vif == pytest.approx(1 / (1 - r2), rel=1e-5)


def test_approx_quantiles_rank_bound(spark):
    root = data_dir("sf0.01")
    p = duck(root, MERGED_PRICES_SQL)
    for r in stats.approx_price_quantiles(spark, root).collect():
        vals = np.sort(p.loc[(p.market_id == r.market_id) & p.price_standard.notna(), "price_standard"].to_numpy())
        n = len(vals)
        assert r.n == n
        lo_rank = np.searchsorted(vals, r.value, side="left") + 1
        hi_rank = np.searchsorted(vals, r.value, side="right")
        assert hi_rank >= lo_rank, "value must be an input value"
        lo, hi = max(1, math.floor(n * (r.q - 0.01))), min(n, math.ceil(n * (r.q + 0.01)))
        assert hi_rank >= lo and lo_rank <= hi
