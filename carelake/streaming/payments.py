"""Payment totals that grow with every micro-batch of explanation-of-benefit documents.

Each batch stores its own sums per payor, month and currency, and the totals are the
sums over all batches.  A batch that is handed over again replaces its own sums, so
nothing counts twice, and merged batches keep the table small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import curate
from carelake.streaming.batch_table import BATCH_COLUMN
from carelake.streaming.incremental import CurationStream


class PaymentStream(CurationStream):
    """Sums of submitted, paid and unpaid amounts under ``root``.

    With ``late_days``, documents created more than so many days before the newest one
    of all earlier batches are left out (their months count as closed) and counted in
    ``late``.  Without it, nothing is too late.  Documents without a creation time
    always count.
    """

    def __init__(self, root: str, late_days: int | None = None):
        super().__init__(
            root, "ExplanationOfBenefit", {"payments": self._in_time, "progress": self._progress}, prepare=curate.eob_payments
        )
        self.late_days = late_days
        self._closed_before = None

    def curate_batch(self, staged: DataFrame, batch_id: int) -> None:
        if self.late_days is not None:
            spark = staged.sparkSession
            earlier = self._table(spark, "progress").read(spark).where(F.col(BATCH_COLUMN) < batch_id)
            self._closed_before = earlier.agg(F.max("newest") - F.make_dt_interval(F.lit(self.late_days))).first()[0]
        super().curate_batch(staged, batch_id)

    def _is_late(self):
        if self._closed_before is None:
            return F.lit(False)
        return F.coalesce(F.col("created") < F.lit(self._closed_before), F.lit(False))

    def _in_time(self, payments: DataFrame) -> DataFrame:
        return curate.payment_totals(payments.where(~self._is_late()))

    def _progress(self, payments: DataFrame) -> DataFrame:
        """How far the documents of a batch reach, and how many item amounts came too late."""
        return payments.agg(F.max("created").alias("newest"), F.count_if(self._is_late()).alias("late"))

    def totals(self, spark: SparkSession) -> DataFrame:
        """``payor, month, currency, submitted, benefit, copay, unpaid_items`` over all batches so far."""
        summed = curate.payment_totals(self.table(spark, "payments"))
        amounts = [F.col(name).cast("double").alias(name) for name in ("submitted", "benefit", "copay")]
        return summed.select("payor", "month", "currency", *amounts, F.col("unpaid").alias("unpaid_items"))

    def late(self, spark: SparkSession) -> int:
        """How many item amounts were left out."""
        return self.table(spark, "progress").agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]
