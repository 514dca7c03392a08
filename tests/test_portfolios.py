"""Portfolio jobs against SQL statements of the same results."""

import pytest

from tests.compare import assert_same_bag, duck
from tests.conftest import data_dir
from tickerflow.plans import portfolio_jobs as P

CASES = [
    (P.momentum_backtest, P.MOMENTUM_BACKTEST_SQL),
    (P.watchlist_performance, P.WATCHLIST_PERFORMANCE_SQL),
    (P.watchlist_value_at_risk, P.WATCHLIST_VALUE_AT_RISK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    result = job(spark, folder)
    assert result.limit(1).count() == 1
    assert_same_bag(result, duck(folder, sql))
