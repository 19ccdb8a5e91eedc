"""Generate small feeds with frequent key collisions and other edge cases.

All data is synthetic, including the names, contacts, accounts and deliberately corrupted text.
Values are sampled from short lists, so duplicates, ties, shared accounts, missing months and
malformed fields are common.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from strataledger.functions.dates import MONTH_NAMES
from strataledger.sources import feeds
from strataledger.sources.feeds import Feed

NAMES = [
    "Torre Ñandú",
    "Casa  Sur",
    "El Valle",
    "Norte",
    "Cerrado",
    "Sin Gastos",
    "Vacío",
    "Corte",
]
MISSPELT_NAMES = [
    "Torre Ñandu",
    "El Vale",
    "Casa Sur",
    "Porte",
    "Nortes",
    "Lejos",
    " ",
    None,
]
ACCOUNTS = [f"{number:022}" for number in range(990, 1008)] + ["0042", "042"]
UNKNOWN_ACCOUNTS = [f"{number:022}" for number in (1009, 1990, 555555)] + ["0043"]
BAD_ACCOUNTS = ["12 34", "1.2E+21", "4²", "", None]
BAD_NUMBERS = ["12,5", "1.250", "1e3", "x", "9" * 19, " ", None]
PERIODS = [date(2024 + month // 12, month % 12 + 1, 1) for month in range(10, 25)]
DELIVERY_TIMES = [
    datetime(2024, 10, 31, 23, 30, tzinfo=UTC),
    datetime(2025, 2, 10, 0, 0, tzinfo=UTC),
    datetime(2025, 2, 10, 22, 0, tzinfo=UTC),
    datetime(2025, 6, 30, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 7, 1, 0, 0, tzinfo=UTC),
    datetime(2026, 1, 14, 12, 0, tzinfo=UTC),
]


def generate_edge_case_feeds(seed: int = 1) -> dict[Feed, list[dict]]:
    """Return the rows for each feed. Line numbers have gaps and are not in arrival order."""
    rng = _FeedRandom(seed)
    rows_by_feed = {
        feeds.BUILDING_SHEET: _make_buildings(),
        feeds.UNIT_FILE: [_make_unit(rng) for _ in range(70)],
        feeds.ACCOUNT_FILE: [_make_account(rng) for _ in range(130)],
        feeds.RESIDENT_FILE: [_make_resident(rng) for _ in range(150)],
        feeds.PAYMENT_FILE: [_make_payment(rng) for _ in range(1500)],
        feeds.COST_FILE: [_make_cost_report(rng) for _ in range(220)],
        feeds.SUPPLIER_SHEET: [_make_supplier(rng) for _ in range(45)],
    }
    for feed, rows in rows_by_feed.items():
        for index, row in enumerate(rows):
            row["line_no"] = 3 * index + 1
            if "received_at" in feed.stamps:
                row["received_at"] = rng.choice(DELIVERY_TIMES)
    rows_by_feed[feeds.ACCOUNT_FILE] += _make_former_accounts(
        rows_by_feed[feeds.ACCOUNT_FILE]
    )
    postings = [_make_posting(rng, 7 * number - 20) for number in range(50)]
    return rows_by_feed | {
        feeds.EXTRA_COSTS: postings + postings[::4],
        feeds.BILLING_RUNS: _make_billing_runs(rng),
        feeds.HOLIDAYS: _make_holidays(),
        feeds.FX_QUOTES: _make_quotes(rng),
    }


class _FeedRandom(random.Random):
    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.12 else common_values)

    def untidy(self, text: str | None) -> str | None:
        return text and self.choice([text, text, f" {text}  ", text.upper()])

    def building(self, names: list[str] = NAMES[:6]) -> str | None:
        return self.untidy(self.mostly(names, MISSPELT_NAMES))

    def account(self, accounts: list[str]) -> str | None:
        return self.untidy(
            self.mostly(accounts, [*BAD_ACCOUNTS, f"{ACCOUNTS[0]} ref 7"])
        )

    def place(self) -> dict:
        return {
            "floor_code": self.untidy(self.mostly(["pb", "1", "01"], ["", None])),
            "door": self.untidy(self.mostly(["a", "e", "f"], ["b", None])),
        }

    def month(self, period: date | None = None) -> dict:
        period = period or self.choice(PERIODS)
        name = self.mostly([MONTH_NAMES[period.month - 1]], ["mar.", None, "mayo"])
        return {"month_name": self.untidy(name), "period_year": period.year}


def _make_buildings() -> list[dict]:
    rows = [
        ("Consorcio 1", "Nombre Viejo", "Calle 1", "0", "100", None),
        (" CONSORCIO  1", " Torre Ñandú ", 'Calle "A", 1', "12", "700", None),
        ("consorcio 01", "Repetido", "Calle 1", "3", "100", None),
        ("+2", "Casa  Sur", "Calle 2", " 08", "350", None),
        ("Consorcio 9", "el valle", "Calle 9", "4", "90", None),
        ("Consorcio -3", "El Valle", "Calle 3", "9", "350", None),
        ("4", "Norte", "Calle 4", "9", "7", None),
        ("Consorcio 5", "Cerrado", "Calle 5", "5", "300", date(2025, 1, 1)),
        ("Consorcio 15", "CERRADO", "Calle 15", "5", "300", None),
        ("Consorcio 6", "Sin Gastos", "Calle 6", "5", "300", None),
        ("Consorcio 7", "Vacío", "Calle 7", "5", "300", None),
        ("Consorcio 8", "Corte", "Calle 8", "5", "300", None),
        ("Consorcio10", "Pegado", "Calle 10", "5", "300", None),
        ("Consorcio 11", "Sin Calle", "  ", "5", "300", None),
        ("Consorcio 12", "Sin Área", "Calle 12", "5", "1.250", None),
        (None, None, None, None, None, None),
    ]
    return [dict(zip(feeds.BUILDING_SHEET.fields, row)) for row in rows]


def _make_unit(rng: _FeedRandom) -> dict:
    return rng.place() | {
        "building_name": rng.building(),
        "unit_no": rng.mostly(
            [f"{number:0{number % 3}}" for number in range(16)], BAD_NUMBERS
        ),
        "coefficient": rng.mostly(
            ["10", "12,5", " 33,335", ",5"], ["0", "-2", "999,995", None]
        ),
        "unit_m2": rng.mostly(["40", "075"], BAD_NUMBERS),
        "has_storage": rng.choice(["SI", " si ", "SÍ", "NO", None]),
        "has_parking": rng.choice(["SI", "Si", "NO"]),
        "storage_m2": rng.mostly(["4", "0"], BAD_NUMBERS),
        "parking_m2": rng.mostly(["12", "-1"], BAD_NUMBERS),
        "closed_on": rng.mostly([None], [date(2025, 3, 1)]),
    }


def _make_account(rng: _FeedRandom) -> dict:
    return rng.place() | {
        "building_name": rng.building(),
        "account_no": rng.account(ACCOUNTS),
    }


def _make_former_accounts(rows: list[dict]) -> list[dict]:
    """Return earlier, superseded account records for the units in the latest delivery."""
    overrides = {"account_no": UNKNOWN_ACCOUNTS[2], "received_at": DELIVERY_TIMES[2]}
    return [
        row | overrides | {"line_no": row["line_no"] + 1}
        for row in rows
        if row["received_at"] == DELIVERY_TIMES[-1] and row["account_no"] in ACCOUNTS
    ]


def _make_resident(rng: _FeedRandom) -> dict:
    return {
        "first_name": rng.untidy(rng.mostly(["jos‚  mar¡a", "ana-luz"], ["", None])),
        "last_name": rng.untidy(rng.mostly(["mu¥oz", "d'arco"], ["Munoz", None])),
        "dni": rng.mostly(
            [f" {number:0{number % 4}}" for number in range(70)], BAD_NUMBERS
        ),
        "email": rng.choice(
            [f"Ana   P‚z{n} @Mail.example" for n in range(9)] + [None, " "]
        ),
        "phone": rng.choice([f" 555-010{n}" for n in range(9)] + [None]),
        "account_no": rng.account(ACCOUNTS),
        "is_tenant": rng.choice(["0", "0", "1", " 01", "1.0", "2", None]),
    }


def _make_payment(rng: _FeedRandom) -> dict:
    day = rng.choice(PERIODS) + timedelta(
        days=rng.choice([-1, 0, 2, 9, 9, 12, 16, 17, 26])
    )
    rare_dates = [
        "31/02/2025",
        "1/1/1899",
        "5/5/25",
        "2025-05-05",
        "1/1/1900",
        "4/1/2031",
        None,
    ]
    common_amounts = [
        "$ 1.000,00",
        "1000",
        " $250,005 ",
        "$ -1.000",
        "$ 3.333,3",
        "-250,005",
    ]
    rare_amounts = [
        "1,234.56",
        "0",
        "$",
        "ARS 5",
        "9.999.999.999,9995",
        "1 000",
        ",5",
        None,
    ]
    return {
        "payment_id": rng.mostly([f"{rng.randrange(-5, 1600):04}"], BAD_NUMBERS),
        "paid_on": rng.mostly(
            [f"{day:%d/%m/%Y} ", f"{day.day}/{day.month}/{day.year}"], rare_dates
        ),
        "account_no": rng.account(ACCOUNTS + UNKNOWN_ACCOUNTS + ACCOUNTS[:1] * 12),
        "amount": rng.mostly(common_amounts, rare_amounts),
    }


def _make_cost_report(rng: _FeedRandom) -> dict:
    common_amounts = ["1.234,56", "1,234.56", " 2000 ", "1500,5", "9.000,00"]
    rare_amounts = [
        "1.234",
        "12,345",
        "1,234,56",
        "$5",
        "-5",
        "0,004",
        "99999999999",
        "",
        None,
    ]
    amount_cols = list(feeds.COST_FILE.fields)[2:]
    is_empty = rng.random() < 0.05
    return (
        {
            name: None if is_empty else rng.mostly(common_amounts, rare_amounts)
            for name in amount_cols
        }
        | rng.month()
        | {"building_name": rng.building([*NAMES[:5], "Vacío"])}
    )


def _make_supplier(rng: _FeedRandom) -> dict:
    cost_types = [
        "de limpieza",
        "limpieza y seguros",
        "administración",
        "servicios publicos",
        "luz",
    ]
    companies = [
        "Brillo",
        "brillo",
        "Agua  -  Norte - Sur",
        "Ñ" * 39 + " y Cía",
        "A-B",
        "-",
        None,
    ]
    return {
        "cost_type": rng.untidy(rng.mostly(cost_types, [" ", None])),
        "company": rng.choice(companies),
        "description": rng.choice([" Cliente 7 ", None]),
        "building_name": rng.building(),
    }


def _make_posting(rng: _FeedRandom, posting_id: int) -> dict:
    return rng.month() | {
        "posting_id": posting_id,
        "building_name": rng.building(),
        "cost_type": rng.choice([" obra ", None]),
        "company": rng.mostly(["Brillo", "Obras"], ["-", "OBRAS", None]),
        "description": rng.mostly(["Techo"], ["techo", None]),
        "instalment_no": rng.mostly([1, 2, 2, 5], [0, None]),
        "instalment_count": rng.choice([3, 6, None]),
        "amount": rng.mostly(
            [Decimal("3000.01"), Decimal("-40000")], [Decimal(0), None]
        ),
    }


def _make_billing_runs(rng: _FeedRandom) -> list[dict]:
    periods = [period for period in PERIODS if period != date(2025, 9, 1)] + PERIODS[
        2:6
    ]
    runs = [
        {
            "month_name": rng.untidy(MONTH_NAMES[period.month - 1]),
            "period_year": period.year,
            "first_due": rng.mostly(
                [period + timedelta(days=9)], [period + timedelta(45), None]
            ),
            "second_due": rng.choice(
                [period + timedelta(16), period + timedelta(50), None]
            ),
        }
        for period in periods
    ]
    runs += [
        {"month_name": "sept", "period_year": 2025},
        {"month_name": "mayo", "period_year": 25},
    ]
    rng.shuffle(runs)
    return [run | {"run_id": run_id} for run_id, run in enumerate(runs)]


def _make_holidays() -> list[dict]:
    consecutive_holidays = [
        date(2024, 12, 9) + timedelta(days=day) for day in range(58)
    ]
    days = [
        *consecutive_holidays,
        date(2025, 5, 1),
        date(2025, 5, 1),
        date(2025, 5, 2),
        None,
    ]
    return [{"holiday_on": day} for day in days]


def _make_quotes(rng: _FeedRandom) -> list[dict]:
    bodies = [
        '{"venta": 1000}',
        ' {"compra": "x", "venta": 812.345} ',
        '{"venta": 1.2e3}',
        '{"venta": "900"}',
        '{"venta": -4}',
        '{"venta": 1e30}',
        '{"Venta": 700}',
        '{"otro": {"venta": 700}}',
        '[{"venta": 700}]',
        '{"venta": 700} resto',
        '{"venta": 700, "compr',
        "{'venta': 700}",
        "<html></html>",
        "",
        None,
    ]
    fetch_times = [rng.choice(DELIVERY_TIMES[1:-1]) for _ in bodies]
    responses = [*zip(fetch_times, bodies), (DELIVERY_TIMES[-1], '{"venta": 640}')]
    return [
        {"quote_id": quote_id, "fetched_at": fetched_at, "body": body}
        for quote_id, (fetched_at, body) in enumerate(responses)
    ]
