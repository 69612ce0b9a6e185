"""Consolidate closing prices from all sources and look them up as of any date."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, lit, struct

from riskloom.functions.numeric import is_positive
from riskloom.operators.returns import (
    SYMBOL_DATE_KEYS,
    get_latest_updates,
    with_returns,
)


def consolidate_closes(
    price_updates: DataFrame,
    daily_prices: DataFrame,
    daily_quotes: DataFrame,
    quote_lines: DataFrame,
    price_lines: DataFrame,
) -> DataFrame:
    """Select one positive close per symbol and date, prioritising sources in argument order.

    The last two sources are accepted file lines. Within a source, ``price_updates`` uses the latest
    update, ``daily_prices`` the last loaded row, and the others the highest close. ``source`` names
    the selected source, and ``n_closes`` above 1 indicates a conflict. ``pct_change`` is computed
    across sources and date gaps.
    """
    sources = {
        "price_updates": get_latest_updates(price_updates, ["close_price"]),
        "daily_prices": daily_prices,
        "daily_quotes": daily_quotes,
        "quote_lines": quote_lines,
        "price_lines": price_lines,
    }

    def select_candidates(source_index: int, name: str) -> DataFrame:
        recency = col("price_id") if name == "daily_prices" else lit(0).cast("long")
        priority = struct(
            lit(-source_index).alias("precedence"), recency.alias("recency")
        )
        return sources[name].select(
            *SYMBOL_DATE_KEYS, "close_price", priority.alias("claim")
        )

    top_candidate = F.max(struct("claim", "close_price")).alias("winner")
    source = lit(list(sources))[-col("winner.claim.precedence")].alias("source")
    closes = (
        reduce(DataFrame.union, map(select_candidates, range(len(sources)), sources))
        .filter(is_positive(col("close_price")))
        .groupBy(*SYMBOL_DATE_KEYS, "close_price")
        .agg(F.max("claim").alias("claim"))
        .groupBy(*SYMBOL_DATE_KEYS)
        .agg(top_candidate, count("*").alias("n_closes"))
        .select(*SYMBOL_DATE_KEYS, "winner.close_price", source, "n_closes")
    )
    return with_returns(closes).drop("previous_close")


def get_closes_as_of(closes: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the as-of close for each distinct ``symbol`` and ``trade_date`` in ``lookup_keys``.

    The result is null before a symbol's first close. Each symbol's window partition is bounded by
    the calendar length.
    """
    is_lookup_row = col("close_price").isNull()
    as_of_window = Window.partitionBy("symbol").orderBy("trade_date", is_lookup_row)
    as_of_close = (
        last("close_price", ignorenulls=True).over(as_of_window).alias("close_price")
    )
    return (
        closes.select(*SYMBOL_DATE_KEYS, "close_price")
        .unionByName(
            lookup_keys.select(*SYMBOL_DATE_KEYS).distinct(), allowMissingColumns=True
        )
        .select(*SYMBOL_DATE_KEYS, as_of_close, is_lookup_row.alias("is_wanted"))
        .filter("is_wanted")
        .drop("is_wanted")
    )
