"""What the fingerprints of claims shuffle."""

from __future__ import annotations

from carelake.operators.claim_changes import claim_fingerprints


def test_lines_shuffle_as_ids_and_hashes(spark, sf001):
    names = ("claims", "organizations", "claim_items", "encounters", "conditions")
    found = claim_fingerprints(**{name: spark.read.parquet(f"{sf001}/{name}.parquet").hint("merge") for name in names})
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffled = plan.split("Exchange hashpartitioning(encounter#")[1].splitlines()[1]
    assert "AS own" in shuffled and "item_display" not in shuffled.split("xxhash64")[0]
