"""Generate a small input dataset with a high density of edge cases.

All data is synthetic, and much of it is deliberately corrupted. Values are drawn from short lists so that
ties, nulls, duplicates and exact boundary values occur frequently.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from payoutlake.sources.inputs import (
    LANDING,
    LEGACY_LANDING,
    MESSAGES,
    NEXT_DELIVERY,
    SCHEMAS,
)
from tests.rows import make_arrow_table, at, day, record

# Maps each symbol to its raw frequency label and payment interval in days.
PAYERS = {
    "AAA": ("Quarterly", 91),
    "BBB": ("MONTHLY", 30),
    "CCC": (" semi-annual ", 182),
    "DDD": ("Annual", 365),
    "EEE": ("Weekly", 45),
    "ÉFF": ("Monthly", 31),
    "GGG\t": ("quarterly", 90),
    "": ("Quarterly", 92),
    None: ("Quarterly", 91),
}
SYMBOLS = [symbol for symbol in PAYERS if symbol is not None] + [
    "UP1",
    "UP2",
    "TW1",
    "TW2",
    "IDLE",
]

BAD_DATES = [
    None,
    "",
    "  ",
    "2024-1-5",
    "2023-02-30",
    "2024-01-05 00:00:00",
    " 2024-01-05",
    "0000-00-00",
    "1970-01-01",
]
BAD_NUMBERS = [None, "", " ", "0,24", "$1", "NaN", "-", "987654321.5"]
EDGE_CASE_NUMBERS = ["0", "-0.1", " 0.3 ", "2.5E-1", "0.2500005", "25"]
BAD_FREQUENCIES = [None, "", "Semi Annual", "Special", "échéance libre", "Annual"]
BAD_VALUES_BY_FIELD = {
    **dict.fromkeys(
        ["date", "recordDate", "paymentDate", "declarationDate"], BAD_DATES
    ),
    **dict.fromkeys(
        ["adjDividend", "dividend", "yield"], BAD_NUMBERS + EDGE_CASE_NUMBERS
    ),
    "frequency": BAD_FREQUENCIES,
    "_ingested_at": [None],
    "_source": [None, "Backup_api"],
}

# Ingestion timestamps at and right next to the boundaries: midnight, ten minutes apart and one day apart.
INGEST_TIMESTAMPS = [
    at(days=days, minutes=minutes, microseconds=microseconds)
    for days in (-62, -61, 29, 30, 150)
    for minutes in (0, 10, 20, 700)
    for microseconds in (-1, 0)
]


def write_edge_case_feed(output_dir: Path, seed: int = 1) -> None:
    """Write each input table as a directory of three Parquet files."""
    rng = random.Random(seed)
    dividends = _generate_dividends(rng)
    later_timestamps = [
        *INGEST_TIMESTAMPS[-2:],
        at(days=220),
        at(days=221),
        at(days=221, hours=1),
    ]
    landing = _generate_deliveries(
        rng,
        dividends + dividends[5:6] * 60 + rng.sample(dividends, 300),
        INGEST_TIMESTAMPS,
        "abcdef",
    )
    next_delivery = _generate_deliveries(
        rng,
        rng.sample(dividends, 150) + _generate_announcements(rng),
        later_timestamps,
        ["f", "x", "y", None],
    )
    legacy = _generate_deliveries(
        rng,
        rng.sample(dividends, 30),
        [at(days=-200), INGEST_TIMESTAMPS[0]],
        ["old", "a"],
    )
    tables = {
        LANDING: landing + _generate_steady_payers(),
        NEXT_DELIVERY: next_delivery + landing[:20],
        LEGACY_LANDING: [{**row, "label": "March 01, 24"} for row in legacy],
        MESSAGES: [],
        "securities": _generate_securities(rng),
        "close_prices": _generate_closing_prices(rng),
        "share_splits": _generate_splits(rng),
        "ticker_changes": _generate_ticker_changes(),
        "portfolio_trades": _generate_trades(
            rng, [day(row["date"]) for row in dividends if row["date"] > "2023"]
        ),
        "market_holidays": _generate_holidays(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows[part::3]),
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )


def _generate_dividends(rng: random.Random) -> list[dict]:
    rows = []
    for symbol, (frequency, interval_days) in PAYERS.items():
        ex_date, amount = date(2018, 1, 1), Decimal("0.5")
        while ex_date < date(2026, 2, 1):
            amount = round(
                amount * Decimal(rng.choice(["1", "1", "1.05", "1.25", "0.8"])), 4
            )
            fields = {
                "frequency": frequency,
                "paymentDate": str(
                    ex_date + timedelta(days=rng.choice([0, 7, 10, 30]))
                ),
                "recordDate": str(ex_date + timedelta(days=rng.choice([-1, 1, 2]))),
                "declarationDate": rng.choice(
                    [None, str(ex_date - timedelta(days=20))]
                ),
            }
            for offset_days in rng.choice([[0]] * 15 + [[], [0, 5], [0, 2, 6]]):
                ratio = rng.choice(["0.01", "0.011", "0.01200001", "0.013000005"])
                rows.append(
                    record(
                        symbol,
                        ex_date + timedelta(offset_days),
                        amount,
                        ratio=ratio,
                        **fields,
                    )
                )
            ex_date += timedelta(
                days=rng.choice(
                    [interval_days] * 30 + [interval_days * 3 // 2, interval_days * 4]
                )
            )
    return rows


def _generate_announcements(rng: random.Random) -> list[dict]:
    ex_dates = ["2025-12-31", "2026-01-01", "2026-01-02", "2027-03-01"]
    return [
        record(rng.choice(SYMBOLS), rng.choice(ex_dates), rng.choice("12"))
        for _ in range(40)
    ]


def _generate_steady_payers() -> list[dict]:
    """Generate two payers with rising dividends, and a chain of symbols where only neighbours share a year's schedule."""
    rows = []
    for i in range(33):
        ex_date = date(2018, 1, 1) + timedelta(days=91 * i)
        fields = {"paymentDate": str(ex_date + timedelta(days=5)), "_batch_id": "clean"}
        rows += [
            record(symbol, ex_date, f"1.{i:02d}", **fields) for symbol in ("UP1", "UP2")
        ]
        rows += [
            record(f"TW{(ex_date.year + year_offset) * 7 % 10}", ex_date, "3", **fields)
            for year_offset in (0, 1)
        ]
    return rows


def _generate_deliveries(
    rng: random.Random, dividends: list[dict], timestamps: list, batch_ids: list | str
) -> list[dict]:
    rows = []
    for dividend in dividends:
        row = {
            **dividend,
            "_ingested_at": rng.choice(timestamps),
            "_source": rng.choice(
                ["primary_api", "primary_api", "backup_api", "backup_api", "manual_fix"]
            ),
            "_batch_id": rng.choice(batch_ids),
        }
        if row["symbol"] is not None and rng.random() < 0.3:
            row["symbol"] = f" {row['symbol'].lower()} "
        if rng.random() < 0.1:
            row["adjDividend"] = row["dividend"] = rng.choice(["0.4", "0.50"])
        row |= {
            field: rng.choice(values)
            for field, values in BAD_VALUES_BY_FIELD.items()
            if rng.random() < 0.04
        }
        rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _generate_securities(rng: random.Random) -> list[tuple]:
    return [
        (
            symbol,
            f'"{symbol}" & Söhne 株式会社',
            rng.choice([None, "Energy", "Energy"]),
            rng.choice([None, "EAST", "EAST", "WEST", "UNKNOWN"]),
            rng.choice([None, [], ["ALL"], ["ALL", "ALL", None], ["ALL", "all"]]),
            None,
            rng.choice(
                [
                    None,
                    None,
                    None,
                    date(2025, 12, 31),
                    date(2026, 1, 1),
                    date(2026, 1, 2),
                ]
            ),
        )
        for symbol in SYMBOLS
        if symbol != "CCC"
    ]


def _generate_closing_prices(rng: random.Random) -> list[tuple]:
    price_dates = [
        date(year, month, day_of_month)
        for year in range(2020, 2026)
        for month, day_of_month in ((1, 1), (6, 30), (12, 1), (12, 31))
    ]
    prices = [None, Decimal(0), *map(Decimal, ["0.5", "8", "12.5", "33.3333", "20000"])]
    rows = [
        (symbol, price_date, rng.choice(prices))
        for symbol in SYMBOLS
        for price_date in price_dates
        if rng.random() < 0.8
    ]
    return rows + rows[::7]


def _generate_splits(rng: random.Random) -> list[tuple]:
    split_dates = [
        date(2018, 1, 1),
        date(2018, 4, 2),
        date(2021, 5, 5),
        date(2026, 6, 1),
    ]
    share_counts = [None, 0, 1, 1, 2, 3, 20]
    rows = [
        (symbol, split_date, rng.choice(share_counts), rng.choice(share_counts))
        for symbol in SYMBOLS
        for split_date in split_dates
    ]
    return rows + rows[::3]


def _generate_ticker_changes() -> list[tuple]:
    early, late = date(2020, 1, 1), date(2024, 1, 1)
    chain = [(f"OLD{i}", f"OLD{i + 1}", early) for i in range(9)] + [
        ("OLD9", "AAA", None)
    ]
    mergers = [
        ("BBB", "OLD7", late),
        ("CCC", "AAA", late),
        ("DDD", "AAA", late),
        ("UP1", "NEW", None),
    ] * 2
    conflicts = [
        ("CCC", "ZZZ", early),
        ("DDD", "A", late),
        ("DDD", "ZZZ", None),
        ("AAA", "AAA", late),
    ]
    cycle = [
        ("EEE", "RING1", late),
        ("RING1", "RING2", late),
        ("RING2", "RING1", late),
        ("UP2", None, late),
    ]
    return chain + mergers + conflicts + cycle


def _generate_trades(rng: random.Random, ex_dates: list[date]) -> list[tuple]:
    trade_dates = rng.sample(ex_dates, 25) + [
        date(2021, 1, 1),
        date(2024, 12, 31),
        date(2025, 12, 31),
        date(2026, 1, 1),
    ]
    rows = [
        (
            trade_id,
            rng.choice([1, 1, 1, 2, 3, 4]),
            rng.choice([*SYMBOLS, None, *[" bbb", "Bbb "] * 4]),
            rng.choice(trade_dates),
            Decimal(rng.choice(["10", "10", "20", "2.5001", "0", "-10", "-15"])),
            rng.choice([None, Decimal(0), *map(Decimal, ["9.9999", "12", "40"] * 6)]),
        )
        for trade_id in range(300)
    ]
    return rows + rows[::10]


def _generate_holidays(rng: random.Random) -> list[tuple]:
    dates = [date(2023, 1, 1) + timedelta(days=i) for i in range(1100)]
    rows = [
        (exchange, holiday_date)
        for exchange in ("EAST", "WEST")
        for holiday_date in dates
        if rng.random() < 0.7
    ]
    return rows + rows[::5]
