"""Data quality checks for the change logs and history. Most return only violations, so valid data yields no rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.functions.money import difference, coalesce_zero
from revledger.operators.checks import check_rules, duplicate_keys
from revledger.operators.frames import union_by_name
from revledger.operators.joins import skew_safe_join
from revledger.operators.latest import unpack_struct
from revledger.operators.ranking import running_total
from revledger.operators.scd2 import get_current_versions
from revledger.operators.skew import find_hot_keys
from revledger.plans.gmv import subsidiary_series
from revledger.plans.purchases import (
    get_latest_purchases,
    get_latest_subsidiaries,
    join_items,
)
from revledger.schemas import (
    CHANGED_AT,
    EXTRA_INFO,
    INGESTED_ON,
    PRODUCT_ITEM,
    PURCHASE,
    SERIES,
    ChangeLog,
)
from revledger.sources.tables import ChangeLogs, union_per_log

# Logs containing the related records required to complete a purchase.
RELATED_LOGS = (PRODUCT_ITEM, EXTRA_INFO)


def get_validation_rules(table: ChangeLog) -> dict[str, Column]:
    """Return a log's row-level validation rules, keyed by rule name."""
    release_date = F.col("release_date")
    rules_by_table = {
        PURCHASE.name: {
            "order_date_present": F.isnotnull("order_date"),
            "item_present": F.isnotnull("prod_item_id"),
            "producer_present": F.isnotnull("producer_id"),
            "release_not_before_order": release_date.isNull()
            | (release_date >= F.col("order_date")),
        },
        PRODUCT_ITEM.name: {
            "value_not_negative": F.col("purchase_value") >= 0,
            "quantity_positive": F.col("item_quantity") > 0,
        },
        EXTRA_INFO.name: {"subsidiary_present": F.col("subsidiary") != ""},
    }
    return {
        **rules_by_table[table.name],
        "filed_same_day": F.col(INGESTED_ON) == F.col(CHANGED_AT).cast("date"),
    }


def rule_failures(logs: ChangeLogs) -> DataFrame:
    """Count checked and failed rows per log and rule."""
    return union_per_log(
        logs, lambda table, log: check_rules(log, get_validation_rules(table))
    )


def profile_duplicates(logs: ChangeLogs) -> DataFrame:
    """Profile duplicate, superseded and conflicting rows in each log.

    A conflict is a key and change timestamp with multiple distinct rows. A key is ambiguous if its latest
    change has a conflict, so its state depends on the tie-breaker.
    """

    def profile_log(table: ChangeLog, log: DataFrame) -> DataFrame:
        row_counts = (
            find_hot_keys(log, [table.key])
            .colocate(log)
            .groupBy(*table.columns)
            .count()
        )
        timestamp_counts = row_counts.groupBy(table.key, CHANGED_AT).agg(
            F.sum("count").alias("rows"), F.count("*").alias("images")
        )
        has_conflict = F.col("images") > 1
        key_stats = timestamp_counts.groupBy(table.key).agg(
            F.sum("rows").alias("rows"),
            F.sum("images").alias("images"),
            F.count_if(has_conflict).alias("conflicts"),
            F.max_by(has_conflict, CHANGED_AT).alias("ambiguous"),
        )
        return key_stats.agg(
            coalesce_zero(F.sum("rows")).alias("row_count"),
            coalesce_zero(F.sum("images")).alias("distinct_rows"),
            F.count("*").alias("key_count"),
            coalesce_zero(F.sum("conflicts")).alias("conflicts"),
            F.count_if("ambiguous").alias("ambiguous_keys"),
            coalesce_zero(F.max("rows")).alias("max_rows_per_key"),
        )

    return union_per_log(logs, profile_log)


def get_related_record_arrivals(logs: ChangeLogs) -> DataFrame:
    """Return one row per purchase and related log, with the first ingestion dates of both records.

    ``partner_filed`` is null if the related record is missing. Items are joined on the latest ``prod_item_id``.
    """
    first_ingested_on = F.min(INGESTED_ON)
    purchases = get_latest_purchases(
        logs,
        "prod_item_id",
        "release_date",
        summaries=[first_ingested_on.alias("first_filed")],
    )
    extra_info_arrivals = logs.extra_info.groupBy(EXTRA_INFO.key).agg(
        first_ingested_on.alias(EXTRA_INFO.name)
    )
    item_arrivals = logs.item.groupBy(PRODUCT_ITEM.key).agg(
        first_ingested_on.alias(PRODUCT_ITEM.name)
    )
    joined = join_items(
        purchases.join(extra_info_arrivals, EXTRA_INFO.key, "left"),
        item_arrivals,
        logs.hot_items,
    )
    return joined.unpivot(
        purchases.columns,
        [table.name for table in RELATED_LOGS],
        "log_name",
        "partner_filed",
    )


def pending_arrivals(logs: ChangeLogs, day: date) -> DataFrame:
    """Find purchases missing an item or subsidiary record as of ``day``, with the number of days pending."""
    missing = get_related_record_arrivals(logs.filed_through(day)).filter(
        F.isnull("partner_filed")
    )
    return missing.select(
        "purchase_id",
        F.col("log_name").alias("missing_log"),
        F.isnotnull("release_date").alias("released"),
        F.datediff(F.lit(day), "first_filed").alias("days_waiting"),
    )


def find_orphan_records(logs: ChangeLogs) -> DataFrame:
    """Find item and subsidiary records that no purchase has ever referenced."""

    def find_log_orphans(table: ChangeLog, log: DataFrame) -> DataFrame:
        key_stats = log.groupBy(table.key).agg(
            F.count("*").alias("row_count"), F.min(INGESTED_ON).alias("first_filed")
        )
        orphans = key_stats.join(
            logs.purchase.select(table.key).distinct(), table.key, "left_anti"
        )
        return orphans.withColumnRenamed(table.key, "record_key").select(
            F.lit(table.name).alias("log_name"), "*"
        )

    return union_by_name(
        find_log_orphans(table, log) for table, log in logs if table in RELATED_LOGS
    )


def misspelt_subsidiaries(logs: ChangeLogs) -> DataFrame:
    """Find subsidiary names that differ from a more frequent spelling only in case, accents or Unicode whitespace.

    Names are matched exactly everywhere else, so each variant's GMV is aggregated separately.
    """
    name_counts = (
        get_latest_subsidiaries(logs)
        .dropna()
        .groupBy("subsidiary")
        .agg(F.count("*").alias("purchases"))
    )
    name_counts = name_counts.withColumn(
        "folded",
        F.collate(F.regexp_replace("subsidiary", r"(?U)\s+", ""), "UNICODE_CI_AI"),
    )
    most_frequent = F.min_by("subsidiary", F.struct(-F.col("purchases"), "subsidiary"))
    canonical_names = name_counts.groupBy("folded").agg(
        most_frequent.alias("usual_spelling")
    )
    variants = name_counts.join(canonical_names, "folded").filter(
        F.col("subsidiary") != F.col("usual_spelling")
    )
    return variants.select("subsidiary", "usual_spelling", "purchases")


def duplicate_current(history: DataFrame) -> DataFrame:
    """Find (date, subsidiary) keys with multiple current versions, which current reports double count."""
    return duplicate_keys(
        get_current_versions(history), SERIES.keys, count_as="current_versions"
    )


def repeated_surrogate_keys(history: DataFrame) -> DataFrame:
    """Find duplicate surrogate keys. ``distinct_rows`` is 1 if the rows are exact duplicates."""
    row_counts = history.groupBy(*history.columns).count()
    count_exprs = [
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
    ]
    return (
        row_counts.groupBy(SERIES.surrogate_key)
        .agg(*count_exprs)
        .filter(F.col("row_count") > 1)
    )


def wrong_running_totals(history: DataFrame) -> DataFrame:
    """Find current versions whose stored running total differs from the cumulative sum of current daily GMV."""
    versions = get_current_versions(history)
    cumulative_gmv = running_total(F.sum("gmv_daily"), ["subsidiary"], "reference_date")
    expected = versions.groupBy(*SERIES.keys).agg(
        cumulative_gmv.alias("expected_accumulated")
    )
    stored = versions.select(*SERIES.keys, "snapshot_date", "gmv_accumulated")
    return (
        skew_safe_join(stored, expected, SERIES.keys, "inner")
        .filter(~F.col("gmv_accumulated").eqNullSafe(F.col("expected_accumulated")))
        .withColumn("difference", difference("gmv_accumulated", "expected_accumulated"))
    )


def reconciliation(history: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Recompute the series for the latest snapshot and reconcile it with the history by date and subsidiary.

    ``status`` is the first that applies: ``missing`` from the history, ``unexpected`` in it, ``duplicated``,
    ``different`` in any measure, or ``equal``. A union and aggregation avoids join skew on heavily duplicated keys.
    """
    (latest_snapshot_date,) = history.agg(F.max("snapshot_date")).first()
    measures = F.struct(*SERIES.tracked)
    sides = {
        "computed": subsidiary_series(logs.filed_through(latest_snapshot_date)),
        "stored": get_current_versions(history),
    }
    by_key = union_by_name(
        df.select(*SERIES.keys, measures.alias(side)) for side, df in sides.items()
    ).groupBy(*SERIES.keys)
    compared = by_key.agg(
        F.count("stored").alias("current_rows"),
        F.sum("stored.gmv_daily").alias("stored_daily"),
        *[F.max(side).alias(side) for side in sides],
    )
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("computed"), "unexpected")
        .when(F.col("current_rows") > 1, "duplicated")
        .when(F.col("stored") != F.col("computed"), "different")
        .otherwise("equal")
    )
    recomputed = unpack_struct("computed", SERIES.tracked)
    return compared.select(
        *SERIES.keys,
        *recomputed,
        "current_rows",
        "stored_daily",
        status.alias("status"),
    )
