"""Schemas and file formats of the raw input feeds."""

from __future__ import annotations

from dataclasses import dataclass, field

from strataledger.functions.numbers import COST


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def strings(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and reader configuration for a raw input feed.

    ``fields`` are the columns in the source files. ``stamps`` are ingestion metadata: the line
    number, the file's arrival time and the year supplied with the file. A feed landed as Parquet
    stores both as columns.

    ``marks`` are date fields treated as presence flags, regardless of their value. A truncated line
    is kept if its ``salvaged`` fields can still be parsed. A file with the same content as an
    earlier one is a duplicate, unless ``counts_when_resent`` is set and the arrival times differ.
    """

    name: str
    fields: dict[str, str]
    stamps: dict[str, str]
    file_format: str
    options: dict[str, str]
    json_keys: dict[str, str] = field(default_factory=dict)
    code_page: str | None = None
    is_bulky: bool = False
    marks: tuple[str, ...] = ()
    salvaged: tuple[str, ...] = ()
    counts_when_resent: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """All columns of the landed feed."""
        return self.stamps | self.fields


_LINE_METADATA = {"line_no": "bigint"}
_DELIVERY_METADATA = _LINE_METADATA | {"received_at": "timestamp"}
_CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
_SPREADSHEET_OPTIONS = _CSV_OPTIONS | {"multiLine": "true"}

BUILDING_SHEET = Feed(
    "building_sheet",
    strings("building_label", "building_name", "address", "unit_count", "total_m2")
    | {"closed_on": "date"},
    _LINE_METADATA,
    "csv",
    _SPREADSHEET_OPTIONS,
    marks=("closed_on",),
)

UNIT_FILE = Feed(
    "unit_file",
    strings("building_name", "unit_no", "floor_code", "door", "coefficient", "unit_m2")
    | strings("has_storage", "has_parking", "storage_m2", "parking_m2")
    | {"closed_on": "date"},
    _LINE_METADATA,
    "csv",
    _CSV_OPTIONS | {"sep": "\t", "encoding": "UTF-8"},
    marks=("closed_on",),
)

ACCOUNT_FILE = Feed(
    "account_file",
    strings("account_no", "building_name", "unit_no", "floor_code", "door"),
    _DELIVERY_METADATA,
    "csv",
    _CSV_OPTIONS | {"sep": "|"},
    counts_when_resent=True,
)

RESIDENT_FILE = Feed(
    "resident_file",
    strings(
        "first_name", "last_name", "dni", "email", "phone", "account_no", "is_tenant"
    ),
    _DELIVERY_METADATA,
    "csv",
    _CSV_OPTIONS | {"sep": ";", "encoding": "ISO-8859-1"},
    code_page="cp1252",
)

PAYMENT_FILE = Feed(
    "payment_file",
    strings("payment_id", "paid_on", "account_no", "amount"),
    _DELIVERY_METADATA,
    "csv",
    _CSV_OPTIONS,
    is_bulky=True,
)

# Maps cost file columns to their source JSON keys.
_COST_KEYS = {
    "building_name": "Nombre del consorcio",
    "month_name": "Mes",
    "bank_fees": "BANCARIOS",
    "cleaning": "LIMPIEZA",
    "administration": "ADMINISTRACION",
    "insurance": "SEGUROS",
    "general_costs": "GASTOS GENERALES",
    "water": "SERVICIOS PUBLICOS-Agua",
    "electricity": "SERVICIOS PUBLICOS-Luz",
}

COST_FILE = Feed(
    "cost_file",
    strings(*_COST_KEYS),
    _DELIVERY_METADATA | {"period_year": "int"},
    "json",
    {"multiLine": "true", "mode": "PERMISSIVE"},
    json_keys=_COST_KEYS,
)

SUPPLIER_SHEET = Feed(
    "supplier_sheet",
    strings("cost_type", "company", "description", "building_name"),
    _LINE_METADATA,
    "csv",
    _SPREADSHEET_OPTIONS | {"header": "false"},
)

EXTRA_COSTS = Feed(
    "extra_costs",
    {"posting_id": "bigint", "building_name": "string", "period_year": "int"}
    | strings("month_name", "cost_type", "company", "description")
    | {"instalment_no": "int", "instalment_count": "int", "amount": COST},
    {},
    "csv",
    _CSV_OPTIONS,
)

BILLING_RUNS = Feed(
    "billing_runs",
    {"run_id": "bigint", "month_name": "string", "period_year": "int"}
    | {"first_due": "date", "second_due": "date"},
    {},
    "csv",
    _CSV_OPTIONS | {"mode": "FAILFAST"},
)

# Fail fast on malformed input: a missing holiday would silently shift due dates.
HOLIDAYS = Feed(
    "holidays",
    {"holiday_on": "date"},
    {},
    "json",
    {"multiLine": "true", "mode": "FAILFAST"},
    json_keys={"holiday_on": "fecha"},
)

FX_QUOTES = Feed(
    "fx_quotes",
    {"quote_id": "bigint", "fetched_at": "timestamp", "body": "string"},
    {},
    "json",
    {"mode": "PERMISSIVE"},
    salvaged=("quote_id", "fetched_at"),
)

# Feeds that arrive as text and are validated line by line.
TEXT_FEEDS = (
    BUILDING_SHEET,
    UNIT_FILE,
    ACCOUNT_FILE,
    RESIDENT_FILE,
    PAYMENT_FILE,
    COST_FILE,
    SUPPLIER_SHEET,
)
