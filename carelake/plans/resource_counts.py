"""How many distinct resources arrived, from one small summary per file and resource type.

A summary is a HyperLogLog sketch of resource ids.  Sketches merge without counting an id
twice, so the stored ones answer for any set of files and days.  A run reads only the files
that it has not summarised yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators import ingest
from carelake.plans.ingest import bundle_files
from carelake.session import configure
from carelake.sources.tables import location_for
from carelake.streaming.batch_table import BatchTable, KeyLedger

SKETCH_BITS = 14  # a standard error of about 0.8 %


class ResourceSketches:
    """Sketches ``file_name, arrival_date, resource_type, ids`` of the bundle files seen so far."""

    def __init__(self, spark: SparkSession, root: str):
        schema = spark.createDataFrame([], "file_name string, arrival_date date, resource_type string, ids binary").schema
        self.spark = spark
        self.sketches = BatchTable(f"{root}/resource_sketches", schema)
        self.files = KeyLedger(f"{root}/summarised_files", spark.createDataFrame([], "file_name string").schema)

    def add(self, files: DataFrame) -> None:
        """Summarise the bundle files whose names are new."""
        batch_id = self.files.last_batch(self.spark) + 1
        for table in (self.sketches, self.files):
            table.merge(self.spark, batch_id)
        new = self.files.unseen(files.select("file_name"), batch_id)
        if new.isEmpty():
            return
        log = ingest.ingest_log(ingest.parse_bundles(files.join(new, "file_name", "left_semi")))
        entries = ingest.valid_entries(ingest.entries_of(log))
        found = entries.groupBy("file_name", F.to_date("arrived_at").alias("arrival_date"), "resource_type")
        self.sketches.write(found.agg(F.hll_sketch_agg("resource_id", SKETCH_BITS).alias("ids")), batch_id)
        self.files.write(new, batch_id)

    def by_day(self) -> DataFrame:
        """Estimated distinct resources per day and type: of that day, and up to it."""
        days = self.sketches.read(self.spark).groupBy("arrival_date", "resource_type").agg(F.hll_union_agg("ids").alias("ids"))
        so_far = Window.partitionBy("resource_type").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
        return days.select(
            "arrival_date",
            "resource_type",
            F.hll_sketch_estimate("ids").alias("resources_that_day"),
            F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)).alias("resources_so_far"),
        )


def approx_resources_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate growth of the resource base by arrival day and resource type."""
    configure(spark)
    counts = ResourceSketches(spark, location_for(spark, "resource_counts", base_dir))
    counts.add(bundle_files(spark, base_dir))
    return counts.by_day()
