"""Schemas for all input tables and files."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_BAR_FIELD_TYPES = {
    "high_price": DoubleType(),
    "low_price": DoubleType(),
    "open_price": DoubleType(),
    "close_price": DoubleType(),
    "volume": LongType(),
    "adj_close": DoubleType(),
}
BAR_COLUMNS = tuple(_BAR_FIELD_TYPES)

# Price and quote file schemas, with fields in file order, and the quote file's CSV header.
PRICE_FILE_SCHEMA = _build_schema(trade_date=DateType(), **_BAR_FIELD_TYPES)
QUOTE_FILE_SCHEMA = _build_schema(
    trade_date=DateType(),
    **_BAR_FIELD_TYPES,
    symbol=StringType(),
    pct_change=DoubleType(),
)
QUOTE_HEADER = "Date,High,Low,Open,Close,Volume,Adj Close,Symbol,Pct_Change"

FILE_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
FILE_METADATA_SCHEMA = _build_schema(
    file_path=StringType(), file_size=LongType(), modified_at=TimestampType()
)
REJECTED_LINES_SCHEMA = _build_schema(
    file_path=StringType(),
    file_name=StringType(),
    reason=StringType(),
    line_text=StringType(),
)

TABLE_SCHEMAS = {
    "price_lines": FILE_LINES_SCHEMA,
    "quote_lines": FILE_LINES_SCHEMA,
    "daily_quotes": QUOTE_FILE_SCHEMA,
    "daily_prices": _build_schema(
        price_id=LongType(),
        symbol=StringType(),
        trade_date=DateType(),
        **_BAR_FIELD_TYPES,
    ),
    "price_updates": _build_schema(
        update_id=LongType(),
        symbol=StringType(),
        trade_date=DateType(),
        quoted_at=TimestampType(),
        received_at=TimestampType(),
        **_BAR_FIELD_TYPES,
    ),
    "portfolios": _build_schema(
        portfolio_id=LongType(),
        total_amount=LongType(),
        number_of_stocks=IntegerType(),
        ticker_list=StringType(),
    ),
    "holdings": _build_schema(
        lot_id=LongType(),
        portfolio_id=LongType(),
        symbol=StringType(),
        amount=DoubleType(),
        bought_on=DateType(),
    ),
    "trading_days": _build_schema(trade_date=DateType()),
    "history_periods": _build_schema(
        period_id=LongType(),
        period_name=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
}
