"""Propensity model for the release of initially unpaid purchases.

The prediction is the historical release rate of purchases with the same initial status and amount band. Rates
from small samples are smoothed towards the parent level: a band towards its status, and a status towards the
overall rate. Training is a single aggregation, and unseen feature values fall back to the parent rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import coalesce_zero
from revledger.operators.joins import equi_join, broadcast_if_small
from revledger.operators.latest import row_version_struct, unpack_struct
from revledger.schemas import INGESTED_ON
from revledger.session import checkpointed

# Smoothing pseudo-counts: the weight of the parent-level rate, in number of purchases.
STATUS_PRIOR_WEIGHT = 2
BAND_PRIOR_WEIGHT = 50


@dataclass(frozen=True, eq=False)
class ReleaseModel:
    """Overall release rate, with total (``seen``) and released (``paid``) counts per status and amount band."""

    overall: float
    statuses: DataFrame
    bands: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> ReleaseModel:
        """Fit the model on the output of ``get_initially_unpaid_purchases``."""
        count_exprs = [F.count("*").alias("seen"), F.count_if("released").alias("paid")]
        sum_exprs = [
            coalesce_zero(F.sum(name)).alias(name) for name in ("seen", "paid")
        ]
        band_counts = broadcast_if_small(
            examples.groupBy("status", "band").agg(*count_exprs)
        )
        status_counts = broadcast_if_small(
            band_counts.groupBy("status").agg(*sum_exprs)
        )
        total_count, released_count = status_counts.agg(*sum_exprs).first()
        return cls((released_count + 1) / (total_count + 2), status_counts, band_counts)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a non-null ``probability`` column with the predicted release probability."""
        scored = examples.withColumn("probability", F.lit(self.overall))
        levels = (
            (self.statuses, ["status"], STATUS_PRIOR_WEIGHT),
            (self.bands, ["status", "band"], BAND_PRIOR_WEIGHT),
        )
        for counts, features, prior_weight in levels:
            smoothed_rate = (
                coalesce_zero("paid") + prior_weight * F.col("probability")
            ) / (coalesce_zero("seen") + prior_weight)
            scored = equi_join(scored, counts, features, "left", nulls_match=True)
            scored = scored.withColumn("probability", smoothed_rate).drop(
                "seen", "paid"
            )
        return scored


def get_initially_unpaid_purchases(purchase_log: DataFrame) -> DataFrame:
    """Return first-row features and an ever-released label for purchases whose first row has no release date."""
    columns = ["release_date", "purchase_total_value", "purchase_status", INGESTED_ON]
    first_rows = (
        purchase_log.groupBy("purchase_id")
        .agg(
            F.min(row_version_struct(purchase_log, ["purchase_id"], columns)).alias(
                "_first"
            ),
            F.bool_or(F.isnotnull("release_date")).alias("released"),
        )
        .select("purchase_id", "released", *unpack_struct("_first", columns))
    )
    return first_rows.filter(F.isnull("release_date")).select(
        "purchase_id",
        "released",
        F.col(INGESTED_ON).alias("started_on"),
        # Status is unbounded free text, so hash it to keep the model's rows narrow.
        F.xxhash64("purchase_status").alias("status"),
        _amount_bucket(F.col("purchase_total_value")).alias("band"),
    )


def predict_release_probabilities(
    purchase_log: DataFrame, trained_before: date
) -> DataFrame:
    """Train on initially unpaid purchases ingested before ``trained_before`` and score the later ones."""
    examples = checkpointed(get_initially_unpaid_purchases(purchase_log))
    is_training = F.col("started_on") < trained_before
    model = ReleaseModel.fit(examples.filter(is_training))
    return model.score(examples.filter(~is_training)).select(
        "purchase_id", "released", "probability"
    )


def _amount_bucket(amount: Column) -> Column:
    """Bucket amounts by powers of two. Null and non-positive amounts map to the null bucket."""
    return F.floor(F.log2(amount))
