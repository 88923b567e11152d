"""Schema definitions for the tables that the library reads and writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(18, 2)
AMOUNT = DecimalType(28, 2)
TOTAL = DecimalType(38, 2)

# The last two columns of every change log: the change timestamp and the ingestion date.
CHANGED_AT = "transaction_datetime"
INGESTED_ON = "transaction_date"


@dataclass(frozen=True)
class Table:
    """A table's name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class ChangeLog(Table):
    """A CDC log with one full row image per change. The first column is the record key."""

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """All columns except the key, change timestamp and ingestion date."""
        return [
            column
            for column in self.columns[1:]
            if column not in (CHANGED_AT, INGESTED_ON)
        ]


@dataclass(frozen=True)
class Dimension:
    """The business keys, tracked columns and surrogate key of an SCD Type 2 dimension."""

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    surrogate_key: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.tracked)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_log(name: str, **columns: DataType) -> ChangeLog:
    return ChangeLog(
        name,
        build_schema(
            **columns, **{CHANGED_AT: TimestampNTZType(), INGESTED_ON: DateType()}
        ),
    )


def _field_with_comment(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


PURCHASE = _build_change_log(
    "purchase",
    purchase_id=LongType(),
    buyer_id=LongType(),
    prod_item_id=LongType(),
    order_date=DateType(),
    release_date=DateType(),
    producer_id=LongType(),
    purchase_total_value=PRICE,
    purchase_status=StringType(),
)
PRODUCT_ITEM = _build_change_log(
    "product_item",
    prod_item_id=LongType(),
    product_id=LongType(),
    item_quantity=IntegerType(),
    purchase_value=PRICE,
)
EXTRA_INFO = _build_change_log(
    "purchase_extra_info", purchase_id=LongType(), subsidiary=StringType()
)
CHANGE_LOGS = (PURCHASE, PRODUCT_ITEM, EXTRA_INFO)

LANDING = Table(
    "cdc_landing",
    build_schema(
        line_id=LongType(),
        log_name=StringType(),
        received_at=TimestampNTZType(),
        payload=StringType(),
    ),
)

SERIES = Dimension(
    keys=("reference_date", "subsidiary"),
    tracked=("gmv_daily", "gmv_accumulated", "transaction_count"),
    surrogate_key="sk_gmv",
)

HISTORY = Table(
    "gmv_history",
    StructType(
        [
            _field_with_comment(
                "sk_gmv",
                StringType(),
                "Identifies the version by business day, subsidiary and snapshot",
            ),
            _field_with_comment(
                "reference_date",
                DateType(),
                "Business day on which the purchases were ordered",
            ),
            _field_with_comment(
                "subsidiary", StringType(), "Subsidiary that made the sales"
            ),
            _field_with_comment(
                "gmv_daily", AMOUNT, "Value of the released purchases of the day"
            ),
            _field_with_comment(
                "gmv_accumulated",
                AMOUNT,
                "Running total of the subsidiary through the day",
            ),
            _field_with_comment(
                "transaction_count",
                LongType(),
                "Number of released purchases of the day",
            ),
            _field_with_comment(
                "snapshot_date",
                DateType(),
                "Last filing day seen by the run that wrote the version",
            ),
            _field_with_comment(
                "valid_from", DateType(), "First day on which the figures were believed"
            ),
            _field_with_comment(
                "valid_to",
                DateType(),
                "First day on which they no longer were, null while open",
            ),
            _field_with_comment(
                "is_current", BooleanType(), "True while the version is open"
            ),
            _field_with_comment(
                "created_at", TimestampNTZType(), "When the version was written"
            ),
            _field_with_comment(
                "updated_at", TimestampNTZType(), "When the version was last changed"
            ),
        ]
    ),
)

DAILY_SERIES = Table(
    "gmv_series",
    build_schema(
        reference_date=DateType(),
        subsidiary=StringType(),
        gmv_daily=AMOUNT,
        gmv_accumulated=AMOUNT,
        transaction_count=LongType(),
    ),
)

SNAPSHOT = Table(
    "gmv_snapshot",
    StructType([StructField("snapshot_date", DateType()), *DAILY_SERIES.schema]),
)

RUN_ATTEMPTS = Table(
    "etl_run",
    build_schema(
        run_id=LongType(),
        snapshot_date=DateType(),
        attempt=IntegerType(),
        started_at=TimestampNTZType(),
        finished_at=TimestampNTZType(),
        succeeded=BooleanType(),
        error_message=StringType(),
    ),
)
