"""Ledger table definitions: schemas, keys and partitioning."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from strataledger.functions.numbers import (
    COEFFICIENT,
    COST,
    MONEY,
    PAYMENT,
    PAYMENT_SUM,
)
from strataledger.sources.feeds import Feed, strings

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column's name, data type and the SQL expression that derives it.

    Partitions are named by their string value. An unpartitioned table has one, with an empty name.
    """

    name: str = ""
    kind: str = "string"
    expression: str = "''"

    def counts(self, df: DataFrame) -> dict[str, int]:
        """Collect row counts per partition. The result is bounded by the calendar or a modulus."""
        partition_name = expr(
            f"coalesce(string({self.expression}), '{NULL_PARTITION}')"
        )
        return dict(df.groupBy(partition_name).count().collect())

    def holds(self, partitions: Collection[str], stored: bool = False) -> Column:
        """Build a partition filter. With ``stored``, use the stored partition column directly."""
        value = expr(self.name if stored and self.name else self.expression)
        literals = [
            lit(name).cast(self.kind) for name in partitions if name != NULL_PARTITION
        ]
        return value.isin(literals) | (
            value.isNull() & lit(NULL_PARTITION in partitions)
        )


BY_PERIOD = Partitioning("period", "date", "period")
BY_PAID_MONTH = Partitioning("paid_month", "date", "trunc(paid_on, 'month')")


def partition_by_range(column: str) -> Partitioning:
    """Partition by id range, using at most 256 partitions even if the ids are sparse."""
    return Partitioning("id_range", "int", f"int(pmod(shiftright({column}, 22), 256))")


@dataclass(frozen=True, eq=False)
class Table:
    """A ledger table definition.

    ``personal`` lists the PII columns that can be encrypted. Within a partition, each file consists
    of runs sorted by ``clustered_by``, which enables data skipping for filters on those columns.
    """

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]
    partitioning: Partitioning = Partitioning()
    personal: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        """The storage schema, including the partition column."""
        spec = self.partitioning
        return self.columns | ({spec.name: spec.kind} if spec.name else {})

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast ``df`` to the storage schema and add the SQL expressions in ``extra_exprs``."""
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        df = df.selectExpr(*cast_exprs, *extra_exprs)
        spec = self.partitioning
        return df.withColumn(spec.name, expr(spec.expression)) if spec.name else df

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that Spark can optimize out of joins."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.range(1).selectExpr(*null_exprs).filter("false")


def bigints(*names: str) -> dict[str, str]:
    """Declare bigint columns for ids and counts."""
    return dict.fromkeys(names, "bigint")


def dates(*names: str) -> dict[str, str]:
    """Declare date columns."""
    return dict.fromkeys(names, "date")


def amounts(*names: str) -> dict[str, str]:
    """Declare monetary columns (pesos and cents)."""
    return dict.fromkeys(names, MONEY)


# Identifies the raw source line of each row.
LINEAGE_COLUMNS = {"received_at": "timestamp", "line_no": "bigint"}
_BUILDING_PERIOD_COLUMNS = {"building_id": "bigint", "period": "date"}
_BILL_DATE_COLUMNS = dates("issued_on", "first_due", "second_due")

BUILDINGS = Table(
    "buildings",
    ("building_id",),
    bigints("building_id")
    | strings("building_name", "address")
    | bigints("unit_count", "total_m2")
    | {"active": "boolean", "line_no": "bigint"},
)

UNITS = Table(
    "units",
    ("unit_id",),
    bigints("unit_id", "building_id", "unit_no")
    | strings("floor_code", "door")
    | {"coefficient": COEFFICIENT, "unit_m2": "bigint", "active": "boolean"}
    | strings("account_no"),
    personal=("account_no",),
)

# Per-unit high-water mark that prevents older account lines from overwriting the latest one.
ACCOUNT_MARKS = Table(
    "account_marks", ("unit_id",), bigints("unit_id") | LINEAGE_COLUMNS
)

# All valid account lines, used to build the history regardless of arrival order.
ACCOUNT_LINES = Table(
    "account_lines",
    ("line_no",),
    bigints("building_id")
    | strings("floor_code", "door", "account_no")
    | LINEAGE_COLUMNS,
)

ACCOUNT_HISTORY = Table(
    "account_history",
    ("unit_id", "version"),
    {"unit_id": "bigint", "version": "int", "account_no": "string"}
    | {"valid_from": "timestamp", "valid_to": "timestamp"},
)

ANNEXES = Table(
    "annexes",
    ("unit_id", "kind"),
    {"unit_id": "bigint", "kind": "string"}
    | bigints("building_id", "annex_m2")
    | {"coefficient": COEFFICIENT},
)

PERSONS = Table(
    "persons",
    ("person_id",),
    bigints("person_id", "dni")
    | strings("first_name", "last_name", "email", "phone", "account_no"),
    personal=("dni", "email", "phone", "account_no"),
)

LINKS = Table(
    "links",
    ("person_id", "unit_id", "role"),
    bigints("person_id", "unit_id") | {"role": "string", "linked_at": "timestamp"},
)

PAYMENTS = Table(
    "payments",
    ("payment_id",),
    {
        "payment_id": "bigint",
        "paid_on": "date",
        "account_no": "string",
        "amount": PAYMENT,
    }
    | LINEAGE_COLUMNS
    | {"known": "boolean", "unit_id": "bigint"}
    | _BUILDING_PERIOD_COLUMNS,
    BY_PAID_MONTH,
    personal=("account_no",),
    clustered_by=("building_id", "unit_id"),
)

# Narrow index of payment ids and their locations, used to check deliveries for duplicates.
PAYMENT_IDS = Table(
    "payment_ids",
    ("payment_id",),
    {"payment_id": "bigint", "paid_on": "date"} | LINEAGE_COLUMNS,
    partition_by_range("payment_id"),
    clustered_by=("payment_id",),
)

SUPPLIERS = Table(
    "suppliers",
    ("supplier_id",),
    bigints("supplier_id", "building_id")
    | strings("cost_type", "company", "description"),
)

PERIODS = Table(
    "periods",
    tuple(_BUILDING_PERIOD_COLUMNS),
    _BUILDING_PERIOD_COLUMNS
    | bigints("line_count")
    | amounts("ordinary", "extra", "total")
    | LINEAGE_COLUMNS,
    BY_PERIOD,
)

COST_LINES = Table(
    "cost_lines",
    (*_BUILDING_PERIOD_COLUMNS, "slot"),
    _BUILDING_PERIOD_COLUMNS
    | {"slot": "int"}
    | strings("cost_type", "subtype", "company")
    | {"supplier_id": "bigint", "amount": COST, "invoice_no": "bigint"},
    BY_PERIOD,
)

EXTRA_LINES = Table(
    "extra_lines",
    ("posting_id",),
    bigints("posting_id")
    | _BUILDING_PERIOD_COLUMNS
    | bigints("invoice_no")
    | strings("cost_type", "company", "description")
    | {"instalment_no": "int", "instalment_count": "int", "amount": COST},
)

FX_RATES = Table(
    "fx_rates",
    ("quote_id",),
    {"quote_id": "bigint", "fetched_at": "timestamp", "rate": MONEY},
)

CALENDAR = Table(
    "calendar", ("period",), {"period": "date", "run_id": "bigint"} | _BILL_DATE_COLUMNS
)

BILLS = Table(
    "bills",
    ("unit_id", "period"),
    {"unit_id": "bigint", "period": "date", "building_id": "bigint"}
    | _BILL_DATE_COLUMNS
    | amounts(
        "previous_balance", "received", "debt", "interest", "ordinary", "extra", "total"
    ),
    BY_PERIOD,
    clustered_by=("building_id", "unit_id"),
)

# Billing outcome per building: 'billed', or 'no_period' if the building was skipped.
BILLING_OUTCOMES = Table(
    "billing_outcomes",
    (*_BUILDING_PERIOD_COLUMNS, "outcome"),
    _BUILDING_PERIOD_COLUMNS | strings("outcome") | bigints("bills_issued"),
)

CLOSINGS = Table(
    "closings",
    tuple(_BUILDING_PERIOD_COLUMNS),
    BILLING_OUTCOMES.columns
    | amounts("billed", "billed_usd")
    | bigints("payments_matched", "account_versions")
    | amounts("closing_balance"),
    BY_PERIOD,
)

RUN_LOG = Table(
    "run_log",
    ("run_id", "building_id"),
    bigints("run_id")
    | _BUILDING_PERIOD_COLUMNS
    | strings("outcome")
    | bigints("bills_issued", "payments_matched"),
)

STATEMENT = Table(
    "statement",
    tuple(_BUILDING_PERIOD_COLUMNS),
    _BUILDING_PERIOD_COLUMNS
    | amounts(
        "opening_balance", "income", "overdue_income", "expenses", "closing_balance"
    ),
)

FILE_REGISTER = Table(
    "file_register",
    ("source", "file", "received_at"),
    strings("source", "file")
    | {"received_at": "timestamp", "delivery_id": "bigint", "status": "string"}
    | bigints("lines", "refused")
    | {"amount": PAYMENT_SUM},
)


def quarantine_table(feed: Feed) -> Table:
    """Define the table for a feed's rejected lines: raw fields, source file and reason."""
    key_col = next(iter(feed.columns))
    return Table(
        f"quarantine_{feed.name}", (key_col,), feed.columns | strings("file", "reason")
    )


def corrupt_records_table(feed: Feed) -> Table:
    """Define the table for unparseable input: an entire JSON file, or a line missing its id."""
    return Table(
        f"damaged_{feed.name}", ("file", "text"), strings("file", "text", "reason")
    )


def deliveries_table(feed: Feed) -> Table:
    """Define the table of delivered files: status (loaded, copy or damaged) and line numbers."""
    return Table(
        f"deliveries_{feed.name}",
        ("file", "received_at", "digest"),
        {"file": "string", "received_at": "timestamp"}
        | strings("digest", "status")
        | bigints("lines", "last_line"),
    )
