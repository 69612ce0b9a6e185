"""A small synthetic market dataset covering every edge case the jobs must handle."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources.schemas import QUOTE_HEADER, TABLE_SCHEMAS

TRADING_DAYS = [day.date() for day in pd.bdate_range("2022-09-01", "2023-11-30")]
SATURDAY = date(2023, 3, 4)
PRICE_HEADER = "Date,High,Low,Open,Close,Volume,Adj Close"
NAN, INF = math.nan, math.inf
REGULAR_SYMBOLS = ["HOT", "AAA", "BBB", "CCC", "DD-B", "EE.XQ", "hot", "ÄÖ"]


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from rows. The schema is a table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def make_price_bar(close: float | None, open_price: float | None = 100.0) -> tuple:
    return 200.0, 1.0, open_price, close, 1000, close


def make_quote(
    symbol: str, day: date, pct_change: float | None, close: float | None = 100.0
) -> tuple:
    return day, *make_price_bar(close), symbol, pct_change


def quotes_from_returns(returns: dict[str, np.ndarray | list]) -> list[tuple]:
    """Build quotes for consecutive trading days, skipping days whose return is None."""
    return [
        make_quote(symbol, day, float(value))
        for symbol, values in returns.items()
        for day, value in zip(TRADING_DAYS, values, strict=False)
        if value is not None
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "daily_quotes": _shuffle_rows(_quotes(rng), rng),
        "daily_prices": _make_prices(rng),
        "price_updates": _shuffle_rows(_make_price_updates(rng), rng),
        "portfolios": _make_portfolios(),
        "holdings": _make_holdings(),
        "trading_days": [(day,) for day in TRADING_DAYS],
        "history_periods": [
            (1, "all", None, None),
            (2, "review", TRADING_DAYS[10], TRADING_DAYS[90]),
            (3, "review", TRADING_DAYS[60], None),
            (4, "one day", TRADING_DAYS[30], TRADING_DAYS[30]),
            (5, "before", None, date(2001, 1, 1)),
            (6, "backwards", TRADING_DAYS[50], TRADING_DAYS[40]),
        ],
        "price_lines": _number_lines(PRICE_FILES),
        "quote_lines": _number_lines(QUOTE_FILES),
    }


# The malformed lines and the error page in these files are synthetic test data.
PRICE_FILES = {
    "AAA.csv": [
        PRICE_HEADER,
        "2024-01-05,9,1,5,121,700.0,121",
        "2024-01-04,9,1,5,110,7e2,110,extra",
        "2024-01-04, 9, 1, n/a, 55, 7.5, inf",
        "2024-02-30,9,1,5,100,700,100",
        "2024-01-03,null,null,null,null,null,null",
        "",
        "2024-01-02,9,1,5,1e2,700,100",
        "2024-01-01,9,1,5,100",
    ],
    "^b +c%20.X.csv": [
        "2024-01-02,,,,100,,",
        "2024-01-03,,,,0,,",
        "2024-01-04,,,,50,,",
    ],
    "BARE.csv": [PRICE_HEADER],
    "DOWN.csv": ["<html>" + "try again, later, " * 500 + "</html>"],
}
QUOTE_FILES = {
    "joined.csv": [
        QUOTE_HEADER,
        "2024-01-02,9,1,5,100,700.0,100,AAA,1.5",
        "2024-01-02,9,1,5,100,700.0,100,AAA,1.5",
        "2024-01-03, x, 1, 5, 100, -1, 100, AAA , -2E0 ,extra",
        QUOTE_HEADER,
        "2024-01-02,,,,,,,aaa,-0.0",
        "",
        " ",
        "2024-01-02,9,1,5,100,700,100,AAA",
        "2024-1-2,9,1,5,100,700,100,AAA,1",
        "date,9,1,5,100,700,100,AAA,1",
        "2024-01-04,9,1,5,100,700,100, ,1",
        *(
            f"2024-01-04,9,1,5,100,700,100,AAA,{bad_value}"
            for bad_value in ("", "NaN", "inf", "1d", "1e999")
        ),
    ],
    "no header.csv": ["2024-01-02,,,,,,,aaa,0", '2024-01-03,,,,,,,"B,.5'],
    "BARE.csv": [QUOTE_HEADER],
}


def _quotes(rng: np.random.Generator) -> list[tuple]:
    n_days = len(TRADING_DAYS)
    market_returns = rng.normal(0, np.where(np.arange(n_days) % 110 > 80, 2.0, 0.7))
    base_returns = {
        symbol: (0.6 + 0.1 * i) * market_returns
        + rng.standard_t(4, n_days)
        + 0.2 * (-1) ** i
        for i, symbol in enumerate(
            [*REGULAR_SYMBOLS, "EARLY", "LATE", "GAPPY", "STALE", "WILD"]
        )
    }
    returns = {symbol: list(values) for symbol, values in base_returns.items()}
    returns["TWIN"] = base_returns["AAA"] + rng.normal(0, 0.4, n_days)
    returns["COUSIN"] = returns["TWIN"] + rng.normal(0, 0.8, n_days)
    returns["HEDGE"] = -base_returns["BBB"]
    returns["FLAT"] = [0.0] * n_days
    returns["EARLY"][100:] = []
    returns["LATE"][:230] = [None] * 230
    returns["GAPPY"][20:23] = [None] * 3
    returns["GAPPY"][120:170] = [None] * 50
    returns["STALE"][5:7] = [0.0] * 2
    returns["STALE"][40:45] = [0.0, 0.0, None, 0.0, -0.0]
    returns["STALE"][-3:] = [0.0] * 3
    returns["WILD"][70:73] = [900.0, -90.0, -100.0]
    returns |= {"ONCE": [1.5], "": [1.0, -1.0], ' A,"B" ': [0.5, 0.25]}
    return [
        *quotes_from_returns(returns),
        # The first duplicate falls on a date with no GAPPY quote, masking that gap in row counts.
        *(
            make_quote("HOT", TRADING_DAYS[day], value)
            for day, value in ((21, -9.0), (30, 0.25), (30, 0.25))
        ),
        make_quote("CCC", TRADING_DAYS[8], returns["CCC"][8]),
        make_quote("CCC", SATURDAY, -6.0),
        *(
            make_quote("AAA", TRADING_DAYS[3], value, close=value)
            for value in (None, NAN, INF, -INF)
        ),
        make_quote("VOID", TRADING_DAYS[3], NAN, close=0.0),
        (TRADING_DAYS[4], 1.0, 2.0, None, 3.0, -1, 3.0, "VOID", None),
        (TRADING_DAYS[5], None, None, None, None, None, None, "ONCE", 1e-7),
    ]


def _make_portfolios() -> list[tuple]:
    definitions = [
        (100_000, 3, "HOT,AAA,BBB"),
        (4_000_000_001, 3, "BBB,AAA,HOT"),
        (1_000, 2, " HOT , GAPPY,,HOT"),
        (50_000, None, "EARLY,LATE"),
        (7_777, 2, "HOT,NOBODY"),
        (9_000, 2, "HOT, AAA"),
        (12_345, 1, "FLAT"),
        (20_000, 3, "FLAT,STALE,hot"),
        (30_000, 3, "BBB,HEDGE,CCC"),
        (40_000, 2, "AAA,TWIN"),
        (45_000, 3, "TWIN,COUSIN,WILD"),
        (60_000, 9, ",".join([*REGULAR_SYMBOLS, "LATE"])),
        (70_000, 2, "ONCE,ÄÖ"),
        (80_000, 1, "VOID"),
        (None, 2, "HOT,CCC"),
        (0, 1, "HOT"),
        (-5, 1, "AAA"),
        (500, 0, None),
        (500, 1, " , "),
    ]
    return [
        (portfolio_id, *definition)
        for portfolio_id, definition in enumerate(definitions, start=1)
    ]


def _make_holdings() -> list[tuple]:
    lots_by_portfolio = {
        1: [
            ("HOT", 20_000.0),
            ("HOT", 20_000.0),
            ("AAA", 35_000.25),
            ("BBB", 30_000.0),
        ],
        2: [("AAA", 3e9), ("BBB", -1e9), ("CCC", NAN), ("NOBODY", None)],
        3: [("HOT", 600.0), ("GAPPY", 500.0)],
        4: [("EARLY", 25_000.0), ("LATE", 25_000.0)],
        5: [("HOT", 7_000.0), ("NOBODY", 1.0)],
        7: [("FLAT", 12_345.0)],
        8: [("hot", 500.0), ("hot", -500.0), ("STALE", 10_000.0), ("FLAT", 1.0)],
        9: [("BBB", 15_000.0), ("HEDGE", 15_000.0)],
        10: [("TWIN", 9e8)],
        11: [("WILD", 90_000.0), ("COUSIN", -20_000.0)],
        12: [(symbol, 9_000.0 + i) for i, symbol in enumerate(REGULAR_SYMBOLS)],
        13: [("ONCE", 70_000.0), ("", 10.0)],
        15: [("HOT", 40_000.0)],
        16: [("HOT", -40_000.0), ("AAA", INF)],
        99: [("AAA", 0.125), ("VOID", 5.0)],
    }
    dates = [
        None,
        date(2020, 1, 1),
        TRADING_DAYS[0],
        TRADING_DAYS[2],
        date(2022, 9, 4),
        TRADING_DAYS[9],
        date(2030, 1, 1),
    ]
    rows = [
        (portfolio_id, *lot)
        for portfolio_id, lots in lots_by_portfolio.items()
        for lot in lots
    ]
    return [
        (lot_id, *lot, dates[lot_id % len(dates)]) for lot_id, lot in enumerate(rows)
    ]


def _make_prices(rng: np.random.Generator) -> list[tuple]:
    closes = {
        "HOT": list(100 + rng.normal(0, 2, 12)),
        "AAA": [100.0, None, 110.0, NAN, 99.0, INF, 99.0],
        "BBB": [100.0, 0.0, 50.0, -5.0, 60.0],
        "ONCE": [7.0],
    }
    rows = [
        (symbol, day, *make_price_bar(close))
        for symbol, values in closes.items()
        for day, close in zip(TRADING_DAYS, values, strict=False)
    ]
    rows += [
        ("HOT", TRADING_DAYS[3], *make_price_bar(105.0)),
        ("HOT", TRADING_DAYS[5], *make_price_bar(None)),
        ("CCC", TRADING_DAYS[0], 1.0, 1.0, 1.0, 100.0, 0, 49.5),
        ("CCC", TRADING_DAYS[1], 1.0, 1.0, 1.0, 50.0, -1, 49.5),
        ("CCC", TRADING_DAYS[2], 1.0, 1.0, 1.0, 50.0, None, 50.0),
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _make_price_updates(rng: np.random.Generator) -> list[tuple]:
    start = datetime(2022, 9, 20, 13, 0, tzinfo=UTC)
    rows = []
    for update_id in range(150):
        symbol = ["HOT", "HOT", "AAA", "BBB", "FRESH"][rng.integers(5)]
        quoted_at = start + timedelta(minutes=20 * int(rng.integers(10)))
        delay = timedelta(seconds=[0.25, 60, 60.000001, 200_000][rng.integers(4)])
        invalid_close = [None, NAN, 0.0, -1.0, INF][update_id % 5]
        close = invalid_close if update_id % 7 == 0 else float(rng.normal(100, 3))
        day = TRADING_DAYS[rng.integers(1, 16)]
        open_price = None if update_id % 11 == 0 else 100.0
        rows.append(
            (
                update_id,
                symbol,
                day,
                quoted_at,
                quoted_at + delay,
                *make_price_bar(close, open_price),
            )
        )
    return rows + rows[::6]


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _shuffle_rows(rows: list[tuple], rng: np.random.Generator) -> list[tuple]:
    return [rows[i] for i in rng.permutation(len(rows))]
