"""Reports come in their stated order, ties by name."""

from __future__ import annotations

import pytest

from carelake.plans import claims, panel

REPORTS = [
    (claims.encounters_by_organization, "encounter_count", -1),
    (claims.totals_by_item_organization, "total_claims", -1),
    (claims.totals_by_coverage, "total_claims", -1),
    (panel.endpoint_trend, "change", -1),
    (panel.life_vs_gdp, "average_gdp", -1),
    (panel.life_vs_bmi, "average_bmi", 1),
]


@pytest.mark.parametrize("job,value,sign", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_order(spark, data_root, job, value, sign):
    rows = job(spark, str(data_root / "sf0.01")).collect()
    name = next(c for c in rows[0].asDict() if c != value)
    keys = [(r[value] is None, sign * (r[value] or 0), r[name] is None, r[name] or "") for r in rows]
    assert len(rows) > 5
    assert keys == sorted(keys)
