"""The daily job, instrumented with per-stage durations, row counts and a deadline alert."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from revledger.functions.dates import timestamp_ntz_lit, snapshot_date_for
from revledger.plans import purchases
from revledger.plans.gmv import as_snapshot, daily_series
from revledger.schemas import Table, build_schema
from revledger.session import checkpointed
from revledger.sources.appended import AppendOnlyTable
from revledger.sources.snapshots import SnapshotTable, validate_snapshots
from revledger.sources.tables import ChangeLogs, conform_to_schema

LOGGER = logging.getLogger(__name__)

_ROWS_PER_TIMESTAMP_SAMPLE = 256

STAGE_METRICS = Table(
    "stage_metrics",
    build_schema(
        run_time=TimestampNTZType(),
        snapshot_date=DateType(),
        stage_number=IntegerType(),
        stage=StringType(),
        rows_in=LongType(),
        rows_out=LongType(),
        seconds=DoubleType(),
        elapsed_seconds=DoubleType(),
        succeeded=BooleanType(),
        deadline_missed=BooleanType(),
    ),
)


@dataclass
class Stage:
    """Metrics for one stage. The stage's own code sets ``rows_out``."""

    stage: str
    stage_number: int = 0
    rows_in: int | None = None
    rows_out: int | None = None
    seconds: float = 0.0
    elapsed_seconds: float = 0.0
    succeeded: bool = False


class StageTimer:
    """Times the stages of one run. Each stage consumes the previous stage's output and starts when that stage ends."""

    def __init__(self) -> None:
        self.stages: list[Stage] = []
        self._started = time.time()
        self._observed: dict[str, list[Observation]] = {}

    def observed(self, name: str, rows: DataFrame) -> DataFrame:
        """Observe ``rows`` as part of the output of a stage that Spark fuses into the next ``stage`` block.

        Rows are counted in flight, and the stage ends with its last row. No materialization or extra action is needed.
        A stage pipelined into the same tasks as the previous one therefore reports a near-zero duration.
        """
        self._observed.setdefault(name, []).append(observation := Observation())
        now_ms = F.java_method(
            F.lit("java.lang.System"), F.lit("currentTimeMillis")
        ).cast("long")
        sampled_time_ms = F.when(
            F.monotonically_increasing_id() % _ROWS_PER_TIMESTAMP_SAMPLE == 0, now_ms
        )
        return rows.observe(
            observation,
            F.count("*").alias("rows"),
            F.max(sampled_time_ms).alias("ended"),
        )

    @contextmanager
    def stage(self, name: str) -> Iterator[Stage]:
        """Time a block, even if it fails. On success, the observed stages that ran inside it are recorded first."""
        stage = Stage(name)
        try:
            yield stage
            for fused_name, observations in self._observed.items():
                metrics = [
                    _get_observed_metrics(observation) for observation in observations
                ]
                end_time = max(m.get("ended") or 0 for m in metrics) / 1000
                self._record(
                    Stage(
                        fused_name,
                        rows_out=sum(m.get("rows", 0) for m in metrics),
                        succeeded=True,
                    ),
                    end_time,
                )
            stage.succeeded = True
        finally:
            self._observed.clear()
            self._record(stage, time.time())

    def _record(self, stage: Stage, end_time: float) -> None:
        previous = self.stages[-1] if self.stages else Stage("start")
        stage.stage_number = len(self.stages) + 1
        stage.rows_in = (
            stage.rows_out if previous.rows_out is None else previous.rows_out
        )
        # Clamp the end time to allow for executor clock skew.
        stage.elapsed_seconds = max(
            min(end_time, time.time()) - self._started, previous.elapsed_seconds
        )
        stage.seconds = stage.elapsed_seconds - previous.elapsed_seconds
        self.stages.append(stage)


def run_daily_measured(
    logs: ChangeLogs,
    output: str,
    run_time: datetime,
    metrics_folder: str,
    deadline: timedelta,
    alert: Callable[[str], object] = LOGGER.error,
) -> None:
    """Write the same snapshot as ``run_daily``, and append one row per stage to ``metrics_folder``.

    ``alert`` is called as soon as the run exceeds ``deadline``, even if a stage hangs. Metrics are also recorded
    for failed runs. The query plan matches ``run_daily``, with row counters between its steps.
    """
    snapshot_date = snapshot_date_for(run_time)
    stage_timer = StageTimer()
    deadline_timer = threading.Timer(
        deadline.total_seconds(),
        alert,
        [f"the run for {snapshot_date} has not finished within {deadline}"],
    )
    deadline_timer.start()
    try:
        _run_stages(logs, output, run_time, stage_timer)
    finally:
        deadline_timer.cancel()
        stage_metrics(logs.spark, metrics_folder).append(
            _build_metrics_df(logs.spark, stage_timer.stages, run_time, deadline)
        )


def stage_metrics(spark: SparkSession, metrics_folder: str) -> AppendOnlyTable:
    """Return the table of stage metrics for all recorded runs."""
    return AppendOnlyTable(
        spark, metrics_folder, STAGE_METRICS.schema, dated_by="run_time"
    )


def _run_stages(
    logs: ChangeLogs, output: str, run_time: datetime, stage_timer: StageTimer
) -> None:
    snapshot_date = snapshot_date_for(run_time)
    snapshot_table = SnapshotTable(logs.spark, output)
    with stage_timer.stage("aggregate") as stage:
        series_df = checkpointed(
            daily_series(
                _observed_sales(logs.filed_through(snapshot_date), stage_timer)
            )
        )
        stage.rows_out = series_df.count()
    with stage_timer.stage("stamp_and_check") as stage:
        snapshot = validate_snapshots(
            as_snapshot(series_df, snapshot_date), [snapshot_date], run_time
        )
        stage.rows_out = snapshot.row_counts[snapshot_date]
    with stage_timer.stage("write") as stage:
        snapshot_table.save(snapshot)
        stage.rows_out = snapshot_table.read_as_of(snapshot_date).count()


def _observed_sales(logs: ChangeLogs, stage_timer: StageTimer) -> DataFrame:
    """Return the released rows of ``consolidate_purchases``, using the same query plan with observations added."""
    observed_logs = logs.map(partial(stage_timer.observed, "read"))
    observe_dedup = partial(stage_timer.observed, "deduplicate")
    sales_df = purchases.filter_released(
        observe_dedup(
            purchases.get_latest_purchases(observed_logs, *purchases.SALE_COLUMNS)
        )
    )
    with_subsidiary_df = purchases.join_subsidiaries(
        sales_df, observe_dedup(purchases.get_latest_subsidiaries(observed_logs))
    )
    consolidated_df = purchases.join_items(
        with_subsidiary_df,
        observe_dedup(purchases.get_latest_items(observed_logs)),
        logs.hot_items,
    )
    return stage_timer.observed("consolidate", consolidated_df)


def _get_observed_metrics(observation: Observation) -> dict[str, int | None]:
    """Return the observed metrics, or an empty dict if Spark pruned that part of the plan due to an empty input."""
    return observation.get if observation._jo.getRow().length() else {}


def _build_metrics_df(
    spark: SparkSession,
    stages: Sequence[Stage],
    run_time: datetime,
    deadline: timedelta,
) -> DataFrame:
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in asdict(stage).items()])
        for stage in stages
    ]
    metrics_df = spark.range(1).select(
        timestamp_ntz_lit(run_time).alias("run_time"),
        F.lit(snapshot_date_for(run_time)).alias("snapshot_date"),
        F.inline(F.array(*structs)),
    )
    deadline_missed = F.col("elapsed_seconds") > deadline.total_seconds()
    return conform_to_schema(
        metrics_df.withColumn("deadline_missed", deadline_missed), STAGE_METRICS
    )
