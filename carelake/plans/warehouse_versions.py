"""The published claims warehouse: built whole, refreshed by claim, switched in one step.

A version is a small file that names the folders of all tables: four dimensions and
the layers of the fact.  Readers take all tables from one version, so they never see
old and new ones together, and publishing is the writing of one file.

The first layer holds all claims.  Each refresh adds a layer with the rows of the claims
that changed and the ids of those whose earlier rows no longer count.  After
``MOST_LAYERS`` the layers are written together again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import claim_changes, warehouse
from carelake.sources.tables import new_build, read_newest_text, write_text_version

MOST_LAYERS = 8


class ClaimsWarehouse:
    """The claims warehouse under the folder ``root``, which belongs to one set of input tables.

    ``tables`` are the inputs of ``warehouse.fact_claim_item`` by name.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _version(self) -> dict | None:
        text = read_newest_text(self.spark, f"{self.root}/_versions")
        return json.loads(text) if text else None

    def _publish(self, version: dict) -> None:
        write_text_version(self.spark, f"{self.root}/_versions", json.dumps(version))

    def _write(self, name: str, df: DataFrame) -> str:
        return new_build(df, f"{self.root}/{name}")

    def _dimensions(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        found = {
            "dim_organizations": warehouse.dim_organizations(tables["organizations"]),
            "dim_diagnosis": warehouse.dim_diagnosis(tables["claims"]),
            "dim_item_code": warehouse.dim_item_code(tables["claim_items"]),
            "dim_encounter": warehouse.dim_encounter(tables["encounters"]),
        }
        return {name: self._write(name, df) for name, df in found.items()}

    def build(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Build all tables anew, publish them and return the fact."""
        rows = self._write("fact_claim_item", warehouse.fact_claim_item(**tables))
        fingerprints = self._write("fingerprints", claim_changes.claim_fingerprints(**tables))
        self._publish(
            {"dimensions": self._dimensions(tables), "layers": [{"rows": rows, "claims": None}], "fingerprints": fingerprints}
        )
        return self.spark.read.parquet(rows)

    def refresh(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Bring the published warehouse up to date with ``tables``, joining only the claims that changed.

        Returns the fact with a column ``change``: 'new' for claims that it did not have,
        'changed' where any row differs, else 'same'.  Rows of withdrawn claims are gone.
        """
        version, read = self._version(), self.spark.read
        if version is None:
            return self.build(tables).withColumn("change", F.lit(claim_changes.NEW))
        if len(version["layers"]) >= MOST_LAYERS:
            version["layers"] = [{"rows": self._write("fact_claim_item", self._fact(version["layers"])), "claims": None}]
        before, layers = self._fact(version["layers"]), version["layers"]
        fingerprints = self._write("fingerprints", claim_changes.claim_fingerprints(**tables))
        touched = read.parquet(
            self._write(
                "touched_claims",
                claim_changes.touched_claims(read.parquet(version["fingerprints"]), read.parquet(fingerprints)),
            )
        )
        current = touched.where("is_known").select("claim_id")
        only = {name: tables[name].join(current, "claim_id", "left_semi") for name in ("claims", "claim_items")}
        rows = self._write("fact_claim_item", warehouse.fact_claim_item(**(tables | only)))
        old_rows = before.join(touched.where("was_known and is_known"), "claim_id", "left_semi")
        claims = self._write("claim_changes", claim_changes.changes(touched, old_rows, read.parquet(rows)))
        layers = [*layers, {"rows": rows, "claims": claims}]
        self._publish({"dimensions": self._dimensions(tables), "layers": layers, "fingerprints": fingerprints})
        unchanged = before.join(read.parquet(claims), "claim_id", "left_anti").withColumn("change", F.lit(claim_changes.SAME))
        return unchanged.unionByName(read.parquet(rows).join(read.parquet(claims), "claim_id"))

    def _fact(self, layers: list[dict]) -> DataFrame:
        """The rows of each layer whose claims no later layer has."""
        fact = None
        for layer in layers:
            rows = self.spark.read.parquet(layer["rows"])
            if fact is None:
                fact = rows
            else:
                fact = fact.join(self.spark.read.parquet(layer["claims"]), "claim_id", "left_anti").unionByName(rows)
        return fact.select(*warehouse.FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the newest version by name; later versions don't change them."""
        version = self._version()
        if version is None:
            raise FileNotFoundError(f"{self.root} has no published version")
        found = {name: self.spark.read.parquet(folder) for name, folder in version["dimensions"].items()}
        return found | {"fact_claim_item": self._fact(version["layers"])}

    def create_views(self) -> list[str]:
        """Temporary views of all tables of the newest version, for SQL; returns their names."""
        found = self.tables()
        for name, df in found.items():
            df.createOrReplaceTempView(name)
        return list(found)
