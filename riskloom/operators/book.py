"""Historical simulation of many portfolios against one market history.

The cost of this step scales with positions times dates. Packed series are exploded and aggregated
within tasks. A small history is broadcast, as are the most widely held series of a large one. For
the remaining series, each task receives only what it needs, so at most one series per position is
shuffled. Portfolios too wide for one task are aggregated in chunks instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, ceil, col, count, pmod, xxhash64

from riskloom.operators.allocation import compute_held_weights, portfolio_symbols
from riskloom.operators.series import SeriesTable, unpack
from riskloom.workspace import checkpoint_with_metrics

WIDE_PORTFOLIO_SETTING = "spark.riskloom.widePortfolioSymbols"
_DEFAULT_WIDE_PORTFOLIO_SYMBOLS = 1000


@dataclass(frozen=True)
class Book:
    """Checkpointed positions and the market history used to simulate them.

    ``positions`` has ``portfolio_id``, ``symbol`` and the portfolio's ``n_symbols``.
    """

    positions: DataFrame
    history: SeriesTable
    n_positions: int
    widest: int
    #: Pairs of daily output column and the history array that it is exploded from.
    daily: tuple[tuple[str, str], ...] = (
        ("return_pct", "returns"),
        ("n_rows", "counts"),
    )

    @classmethod
    def of(cls, positions: DataFrame, history: SeriesTable) -> Self:
        checkpointed, metrics = checkpoint_with_metrics(
            positions, n_positions=count("*"), widest=F.max("n_symbols")
        )
        return cls(checkpointed, history, **metrics)

    @classmethod
    def held(
        cls, portfolios: DataFrame, holdings: DataFrame, history: SeriesTable
    ) -> Self:
        """Build a book from the holdings of funded portfolios whose symbols all have history."""
        return cls.of(compute_held_weights(portfolios, holdings, history), history)

    @classmethod
    def listed(cls, portfolios: DataFrame, history: SeriesTable) -> Self:
        """Build a book from the portfolios' ticker lists, without weights."""
        return cls.of(portfolio_symbols(portfolios), history)

    def with_positions(self, positions: DataFrame) -> Self:
        """Return a copy with some or all of the same positions, possibly with other columns."""
        return replace(self, positions=positions)

    def with_history(self, history: SeriesTable) -> Self:
        """Return a copy that uses different series for the same symbols."""
        return replace(self, history=history)

    def with_small_counts(self) -> Self:
        """Return a copy with the quote ``counts`` downcast to byte or short where they fit.

        More series then fit in a broadcast or a block, so fewer copies of them are shuffled.
        """
        max_count = self.history.rows.agg(F.max(array_max("counts"))).first()[0] or 0
        element_type = (
            "byte" if max_count < 2**7 else "short" if max_count < 2**15 else "long"
        )
        counts = col("counts").cast(f"array<{element_type}>")
        return self.with_history(self.history.select("dates", "returns", counts))

    def unfolding(self, **array_columns: str) -> Self:
        """Return a copy that explodes other history arrays, given as ``column="array_name"``."""
        return replace(self, daily=tuple(array_columns.items()))

    def split_by_width(self) -> tuple[Self, Self | None]:
        """Split into portfolios that fit in one task and wider ones (None if there are none)."""
        limit = self._width_limit()
        if self.widest <= limit:
            return self, None
        is_wide = col("n_symbols") > limit
        narrow = replace(self, positions=self.positions.filter(~is_wide), widest=limit)
        return narrow, self.with_positions(self.positions.filter(is_wide))

    def series(self) -> DataFrame:
        """Join each quoted position to its symbol's arrays, distributed evenly across tasks."""
        return self.history.scatter(self.positions, self.n_positions, ["portfolio_id"])

    def series_by_portfolio(self) -> DataFrame:
        """Like :meth:`series`, but with each portfolio in one partition, sorted by symbol."""
        return self.history.gather(self.positions, self.n_positions, ["portfolio_id"])

    def series_by_part(self) -> DataFrame:
        """Like :meth:`series_by_portfolio`, per bounded hash bucket (``part``) of a portfolio."""
        n_parts = ceil(col("n_symbols") / self._width_limit())
        bucketed = self.positions.withColumn("part", pmod(xxhash64("symbol"), n_parts))
        return self.history.gather(bucketed, self.n_positions, ["portfolio_id", "part"])

    def position_days(self) -> DataFrame:
        """Return one row per position and quoted date, with ``return_pct`` and ``n_rows``."""
        return self._unfolded(self.series())

    def sum_by_date(
        self, passthrough_cols: Sequence[str] = (), **exprs: Column
    ) -> DataFrame:
        """Sum ``exprs`` over positions, grouped by portfolio and date.

        The result also has ``n_symbols``, the date's quote count ``n_rows`` if available, and
        ``passthrough_cols``, which must be constant within a portfolio.
        """
        keys = ["portfolio_id", *passthrough_cols, "n_symbols", "trade_date"]
        counts = {"n_rows": "n_rows"} if "n_rows" in dict(self.daily) else {}
        sums = [F.sum(expr).alias(name) for name, expr in (counts | exprs).items()]
        narrow, wide = self.split_by_width()
        if self.history.fits_broadcast:
            daily_totals = (
                self._unfolded(narrow.series_by_portfolio()).groupBy(*keys).agg(*sums)
            )
        else:
            series = self.history.deal(
                narrow.positions, self.n_positions, ["portfolio_id"]
            )
            daily_totals = (
                self._unfolded(series).groupBy("task", *keys).agg(*sums).drop("task")
            )
        if wide is not None:
            daily_totals = daily_totals.unionByName(
                wide.position_days().groupBy(*keys).agg(*sums)
            )
        return daily_totals

    def _width_limit(self) -> int:
        conf = self.positions.sparkSession.conf
        return int(
            conf.get(WIDE_PORTFOLIO_SETTING, str(_DEFAULT_WIDE_PORTFOLIO_SYMBOLS))
        )

    def _unfolded(self, series: DataFrame) -> DataFrame:
        return unpack(series, **dict(self.daily))
