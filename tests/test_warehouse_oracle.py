"""Claims warehouse queries against independent DuckDB formulations."""

from __future__ import annotations

import pytest

from carelake.operators import warehouse_sql as sql
from carelake.plans import claims
from table_compare import assert_same_multiset, rows_of_duckdb, rows_of_spark

TABLES = ["claims", "organizations", "claim_items", "encounters", "conditions"]

CASES = [
    (claims.fact_claim_item, sql.FACT_CLAIM_ITEM),
    (claims.claim_item_detail, sql.CLAIM_ITEM_DETAIL),
    (claims.claim_item_lookup, sql.CLAIM_ITEM_LOOKUP),
    (claims.claim_diagnoses, sql.CLAIM_DIAGNOSES),
    (claims.claim_insurances, sql.CLAIM_INSURANCES),
    (claims.claim_conditions, sql.CLAIM_CONDITIONS),
    (claims.claim_condition_codings, sql.CLAIM_CONDITION_CODINGS),
    (claims.claims_with_diagnosis, sql.CLAIMS_WITH_DIAGNOSIS),
    (claims.claims_without_diagnosis, sql.CLAIMS_WITHOUT_DIAGNOSIS),
    (claims.dim_organizations, sql.DIM_ORGANIZATIONS),
    (claims.dim_diagnosis, sql.DIM_DIAGNOSIS),
    (claims.dim_item_code, sql.DIM_ITEM_CODE),
    (claims.dim_encounter, sql.DIM_ENCOUNTER),
    (claims.fact_reconciliation, sql.FACT_RECONCILIATION),
    (claims.top_organizations, sql.TOP_ORGANIZATIONS),
    (claims.top_organizations_per_claim, sql.TOP_ORGANIZATIONS_PER_CLAIM),
    (claims.top_items, sql.TOP_ITEMS),
    (claims.totals_by_item, sql.TOTALS_BY_ITEM),
    (claims.totals_by_item_organization, sql.TOTALS_BY_ITEM_ORGANIZATION),
    (claims.totals_by_coverage, sql.TOTALS_BY_COVERAGE),
    (claims.encounters_by_organization, sql.ENCOUNTERS_BY_ORGANIZATION),
    (claims.claims_by_facility_type, sql.CLAIMS_BY_FACILITY_TYPE),
    (claims.build_claims_warehouse, sql.FACT_CLAIM_ITEM),
    (claims.broken_references, sql.BROKEN_REFERENCES),
    (claims.provider_cost_trends, sql.PROVIDER_COST_TRENDS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, oracle):
    base = data_root / folder
    if not base.exists():
        pytest.skip(f"{base} not present")
    got = rows_of_spark(job(spark, str(base)))
    want = rows_of_duckdb(oracle, str(base), TABLES)
    assert_same_multiset(got, want)
