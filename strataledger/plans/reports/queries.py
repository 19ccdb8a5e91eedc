"""Standard property management reports. Omitted filters match all rows."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strataledger.functions.dates import (
    MONTH_NAMES,
    parse_month_name,
    in_date_range,
    in_year,
)
from strataledger.operators.keyed import filter_by_values
from strataledger.plans.books import Books, RawBooks, open_books
from strataledger.session import materialize
from strataledger.sources.files import create_temp_folder


def _filter_units(
    books: Books, building_id: int | None, floor: str | None = None
) -> DataFrame:
    floor_code = None if floor is None else str(floor).strip(" ").upper()
    return filter_by_values(books.units, building_id=building_id, floor_code=floor_code)
