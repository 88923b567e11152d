"""Revenue rankings for producers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revledger.plans import rankings
from revledger.plans.restatements import rank_shift
from revledger.queries.periods import RANKING_YEAR
from revledger.sources.tables import ChangeLogs


def top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 producers by revenue released in the ranking year."""
    return rankings.top_producers(
        ChangeLogs.in_folder(spark, data_dir), RANKING_YEAR, n=50
    )


def top_products_per_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's top two products by all-time revenue."""
    return rankings.top_products(ChangeLogs.in_folder(spark, data_dir), n=2)


def top_producers_by_subsidiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 producers per subsidiary and year, with their revenue share."""
    return rankings.rank_producers_by_subsidiary(
        ChangeLogs.in_folder(spark, data_dir), n=50
    )


def producer_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking year's top 50 producers at year end and after late-arriving changes."""
    return rank_shift(ChangeLogs.in_folder(spark, data_dir), RANKING_YEAR, n=50)


def revenue_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by release date, GMV by order date and total order value per producer and year."""
    return rankings.compute_revenue_by_rule(ChangeLogs.in_folder(spark, data_dir))
