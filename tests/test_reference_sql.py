"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import duck
from gridmix.plans import (
    feed,
    feed_sql,
    generation,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, duck(root)


def test_approximate_plant_counts_within_bound(spark, data_root):
    root = f"{data_root}/sf0.01"
    con = duck(root)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(feed_sql.APPROX_REPORTING_PLANTS).fetchall()}
    approx = feed.approx_reporting_plants(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        plants, readings = exact[(r.year_month, r.source)]
        assert r.readings == readings
        assert abs(r.plants - plants) <= 0.05 * plants


def test_approximate_quantiles_within_rank_bound(spark, data_root):
    root = f"{data_root}/sf0.01"
    fact = generation.fact_table(spark, root)
    values = {}
    for r in fact.where("month is not null").select("source", "month", "gwh").collect():
        values.setdefault((r.source, r.month), []).append(r.gwh)
    for r in generation.approx_monthly_quantiles(spark, root).collect():
        vals = sorted(values[(r.source, r.month)])
        n = len(vals)
        assert r.rows == n
        for q, got in [(0.5, r.p50_gwh), (0.9, r.p90_gwh)]:
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1
