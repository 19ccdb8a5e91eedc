"""A small property management dataset whose expected results can be calculated by hand.

All names, contacts and accounts are synthetic. Building 1 has two units that split monthly
costs of 200 equally, from January to April 2025. Building 2 has one unit, monthly costs of 50,
and no cost report for March.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from strataledger.functions.dates import MONTH_NAMES
from strataledger.sources import feeds
from strataledger.sources.feeds import Feed

DELIVERED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def lines(
    feed: Feed, *rows: tuple, first_line: int = 1, at: datetime = DELIVERED_AT
) -> list[dict]:
    """Build feed rows with ingestion metadata from tuples of the leading field values."""
    metadata = {"received_at": at, "period_year": 2025}
    return [
        {name: ({"line_no": line_no} | metadata)[name] for name in feed.stamps}
        | dict(zip(feed.fields, values))
        for line_no, values in enumerate(rows, first_line)
    ]


def build_office_feeds() -> dict[Feed, list[dict]]:
    """Return the sample rows for every feed."""
    rows_by_feed = {
        feeds.BUILDING_SHEET: [
            ("Consorcio 1", "Sur", "Calle 1", "2", "100"),
            ("Consorcio 2", "Norte", "Calle 2", "1", "50"),
            ("Consorcio 3", "Este", "Calle 3", "0", "50"),
        ],
        feeds.UNIT_FILE: [
            ("Sur", "1", "PB", "A", "50,00", "50", "NO", "SI", "0", "12"),
            ("Sur", "2", "1", "F", "50,00", "50"),
            ("Norte", "1", "1", "B", "100", "50"),
            ("Oeste", "1", "1", "A", "100", "50"),
        ],
        feeds.ACCOUNT_FILE: [
            ("001", "Sur", "1", "PB", "A"),
            ("002", "Sur", "2", "1", "F"),
            ("003", "Norte", "1", "1", "B"),
        ],
        feeds.RESIDENT_FILE: [
            ("jos‚", "mu¥oz", "11", "Jos‚ @mail.example", "555-0101", "001", "0"),
            ("ana", "paz", "12", "ana@mail.example", None, "002", "0"),
            ("eva", "luz", "13", None, "555-0103", "003", "1"),
        ],
        feeds.PAYMENT_FILE: [
            ("1", "28/02/2025", "001", "$ 40,00"),
            ("2", "01/03/2025", "001", "$ 500,00"),
            ("3", "04/01/2025", "002", "$ 60,00"),
            ("4", "05/01/2025", "002", "$ 40,00"),
            ("5", "20/04/2025", "003", "$ 20,00"),
            ("6", "20/04/2025", "999", "$ 1.234,56"),
            ("1", "28/02/2025", "001", "$ 41,00"),
            ("id", "fecha", "cuenta", "valor"),
        ],
        feeds.COST_FILE: [("Sur", month, "50", "150,00") for month in MONTH_NAMES[:4]]
        + [("Norte", month, None, "50.00") for month in ("enero", "febrero", "abril")],
        feeds.SUPPLIER_SHEET: [("SERVICIO DE LIMPIEZA", "Brillo - Turno", None, "Sur")],
        feeds.EXTRA_COSTS: [
            (1, "Sur", 2025, "mayo", "obra", "Obras", "Techo", 1, 1, 900)
        ],
        feeds.BILLING_RUNS: [
            (
                month,
                MONTH_NAMES[month - 1],
                2025,
                date(2025, month, 10),
                date(2025, month, 25),
            )
            for month in range(1, 6)
        ],
        feeds.HOLIDAYS: [(date(2025, 5, 1),), (date(2025, 5, 2),)],
        feeds.FX_QUOTES: [(1, DELIVERED_AT, '{"venta": 1000}')],
    }
    return {feed: lines(feed, *rows) for feed, rows in rows_by_feed.items()}
