"""Row-count laws of the fan-out fact table, computed in plain Python from its inputs.

Each claim row yields max(1, organization matches) x max(1, sum over its lines
of max(1, encounter matches)) x (sum over its diagnoses of max(1, codings of
each matching condition), at least 1) x max(1, insurances) fact rows.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import warehouse


def _rows(base_dir, name, columns):
    t = pq.read_table(f"{base_dir}/{name}.parquet", columns=columns)
    return list(zip(*(t.column(c).to_pylist() for c in columns)))


def expected_counts(base_dir):
    orgs = Counter(o for (o,) in _rows(base_dir, "organizations", ["organization_id"]) if o is not None)
    encounters = Counter(e for (e,) in _rows(base_dir, "encounters", ["encounter_id"]) if e is not None)
    codings_by_condition = {}
    for cid, codings in _rows(base_dir, "conditions", ["condition_id", "codings"]):
        if cid is not None:
            codings_by_condition.setdefault(cid, []).append(max(1, len(codings or [])))
    lines = Counter()
    for claim_id, enc in _rows(base_dir, "claim_items", ["claim_id", "encounter"]):
        if claim_id is not None:
            lines[claim_id] += max(1, encounters.get(enc, 0) if enc is not None else 0)
    fact = detail = 0
    for claim_id, provider, diagnoses, insurances in _rows(
        base_dir, "claims", ["claim_id", "provider_reference_id", "diagnoses", "all_insurances"]
    ):
        org_factor = max(1, orgs.get(provider, 0) if provider is not None else 0)
        line_factor = max(1, lines.get(claim_id, 0) if claim_id is not None else 0)
        diag_factor = 0
        for d in diagnoses or [None]:
            code = d["diagnosis"] if d else None
            diag_factor += sum(codings_by_condition.get(code, [1])) if code is not None else 1
        per_claim = org_factor * line_factor * max(1, diag_factor)
        detail += per_claim
        fact += per_claim * max(1, len(insurances or []))
    return fact, detail


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def warehouse_inputs(request, spark, data_root):
    base = str(data_root / request.param)
    names = ["claims", "organizations", "claim_items", "encounters", "conditions"]
    return base, [spark.read.parquet(f"{base}/{n}.parquet") for n in names]


def test_fact_and_detail_row_counts(warehouse_inputs):
    base, inputs = warehouse_inputs
    fact_rows, detail_rows = expected_counts(base)
    assert warehouse.fact_claim_item(*inputs).count() == fact_rows
    assert warehouse.claim_item_detail(*inputs).count() == detail_rows


def test_rows_with_and_without_a_diagnosis_add_up(warehouse_inputs):
    _, inputs = warehouse_inputs
    detail = warehouse.claim_item_detail(*inputs)
    with_diagnosis = warehouse.claims_with_diagnosis(detail).count()
    without = detail.where(F.col("diagnosis_code").isNull()).count()
    assert with_diagnosis + without == detail.count()
