"""Per-symbol forecasts from Spark ML models trained on the whole market.

Features for a date or month use only earlier data, so there is no look-ahead bias and a model can
be backtested on the history after its training cut-off as if it had been run daily.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    expr,
    lag,
    least,
    lit,
    percentile,
    size,
    try_divide,
    when,
)

from riskloom.functions.quantiles import WORST, nearest_rank_percentile, collect_sorted
from riskloom.operators.returns import aggregate_monthly_returns
from riskloom.workspace import checkpoint

_MAX_MOVE_PCT = 20.0
_MIN_MOVE_PCT = 0.001
_SYMBOL_LOOKBACKS = (5, 20)
_MARKET_LOOKBACKS = (2, 10)
_WARM_UP_DATES = 20
# A symbol's long-run share of up days is smoothed with a prior of this many days at 50 percent.
_PRIOR_DATES = 60


def next_day_var_model(
    returns: DataFrame, cutoff: date, model_path: str, min_dates: int = 60
) -> DataFrame:
    """Forecast the 5th percentile of each return from ``cutoff`` on, alongside a static baseline.

    A regression predicts the next absolute return from recent symbol and market absolute returns
    (based on Corsi's HAR model). The forecast scales that prediction by the 5th percentile of the
    return-to-prediction ratio in the training data. The model is saved to ``model_path``, which
    must not exist yet, and reloaded for scoring.
    """
    features_df = checkpoint(build_move_features(returns))
    is_training = col("trade_date") < cutoff
    baselines = (
        features_df.filter(is_training)
        .groupBy("symbol")
        .agg(collect_sorted("return_pct").alias("ascending"))
        .filter(size("ascending") >= max(min_dates, _WARM_UP_DATES + 1))
        .select(
            "symbol",
            nearest_rank_percentile(col("ascending"), WORST).alias("baseline_pct"),
        )
    )
    fit_worst_case_model(features_df.filter(is_training)).save(model_path)
    held_out = features_df.filter(~is_training).join(baselines, "symbol")
    scored = PipelineModel.load(model_path).transform(held_out)
    return scored.select(
        "symbol", "trade_date", "return_pct", "baseline_pct", "forecast_pct"
    )


def build_move_features(returns: DataFrame) -> DataFrame:
    """Add the capped absolute return, ``move``, and its trailing averages, ``mean_*``.

    Market features scale each symbol's mean by the ratio of recent to long-run market volatility.
    """
    moves = returns.select(
        "symbol",
        "trade_date",
        "return_pct",
        least(F.abs("return_pct"), lit(_MAX_MOVE_PCT)).alias("move"),
    )

    def market_mean(lookback: int | None) -> Column:
        window = _lookback_window(Window.orderBy("trade_date"), lookback)
        return F.sum("total").over(window) / F.sum("count").over(window)

    # The market aggregate has one row per date, so it is small enough for an unpartitioned window
    # and a broadcast join.
    market = (
        moves.groupBy("trade_date")
        .agg(F.sum("move").alias("total"), count("*").alias("count"))
        .select(
            "trade_date",
            *(
                try_divide(market_mean(lookback), market_mean(None)).alias(
                    f"unrest_{lookback}"
                )
                for lookback in _MARKET_LOOKBACKS
            ),
        )
        .fillna(1.0)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    rolling_means = {
        f"mean_{lookback}": avg("move").over(_lookback_window(symbol_window, lookback))
        for lookback in _SYMBOL_LOOKBACKS
    }
    expanding_window = _lookback_window(symbol_window, None)
    return (
        moves.withColumns(
            {
                "n_before": count("*").over(expanding_window),
                "mean_all": avg("move").over(expanding_window),
                **rolling_means,
            }
        )
        .join(broadcast(market), "trade_date")
        .withColumns(
            {
                f"mean_market_{lookback}": expr(f"mean_all * unrest_{lookback}")
                for lookback in _MARKET_LOOKBACKS
            }
        )
    )


def fit_worst_case_model(features_df: DataFrame) -> PipelineModel:
    """Fit a model that adds ``forecast_pct`` to the output of :func:`build_move_features`."""
    training = features_df.filter(col("n_before") >= _WARM_UP_DATES)
    if training.isEmpty():
        return _make_sql_model("-2 * mean_all AS forecast_pct")
    feature_cols = [name for name in features_df.columns if name.startswith("mean_")]
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LinearRegression(labelCol="move", weightCol="precision", fitIntercept=False),
    ]
    # Weight errors relative to each symbol's mean move so volatile symbols do not dominate the fit.
    precision = F.pow(col("mean_all") + 0.1, -2)
    move_model = Pipeline(stages=stages).fit(
        training.withColumn("precision", precision)
    )
    move_sql = f"greatest(prediction, {_MIN_MOVE_PCT}D)"
    # Clip and bin to thousandths so that the exact percentile needs only a bounded histogram.
    binned_ratio = expr(
        f"floor(1000 * least(greatest(return_pct / {move_sql}, -20), 20))"
    )
    multiplier = (
        move_model.transform(training)
        .agg(percentile(binned_ratio, WORST) / 1000)
        .collect()[0][0]
    )
    scaling_model = _make_sql_model(f"{multiplier}D * {move_sql} AS forecast_pct")
    return PipelineModel([*move_model.stages, *scaling_model.stages])


def next_month_gainer_model(
    returns: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the ``probability`` that a symbol is a gainer in each month from ``cutoff`` on.

    A logistic regression uses the symbol's previous-month and long-run shares of up days. The model
    is saved to ``model_path``, which must not exist yet, and reloaded for scoring.
    """
    if cutoff.day != 1:
        raise ValueError(f"cutoff must be the first day of a month, not {cutoff}")
    features_df = checkpoint(build_up_day_features(returns))
    is_training = col("month_start") < cutoff
    fit_gainer_model(features_df.filter(is_training)).save(model_path)
    scored = PipelineModel.load(model_path).transform(features_df.filter(~is_training))
    if "chances" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("chances")[1])
    return scored.select(
        "symbol", "month_start", "is_gainer", "previous_share", "probability"
    )


def build_up_day_features(returns: DataFrame) -> DataFrame:
    """Compute the previous-month and long-run shares of up days for each symbol and month.

    A month is dropped if the symbol has no returns in the preceding calendar month.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("month_start")
    expanding_window = _lookback_window(symbol_window, None)
    up_share = col("n_up") / col("n_dates")
    long_run_share = (F.sum("n_up").over(expanding_window) + _PRIOR_DATES / 2) / (
        F.sum("n_dates").over(expanding_window) + _PRIOR_DATES
    )
    is_consecutive = lag("month_start").over(symbol_window) == add_months(
        "month_start", -1
    )
    return (
        aggregate_monthly_returns(returns)
        .select(
            "symbol",
            "month_start",
            (up_share > 0.5).alias("is_gainer"),
            when(is_consecutive, lag(up_share).over(symbol_window)).alias(
                "previous_share"
            ),
            long_run_share.alias("long_run_share"),
        )
        .filter(col("previous_share").isNotNull())
    )


def fit_gainer_model(features_df: DataFrame) -> PipelineModel:
    """Fit a classifier on the output of :func:`build_up_day_features`.

    Falls back to predicting ``previous_share`` if the training data has fewer than two classes.
    """
    training = features_df.withColumn("label", col("is_gainer").cast("double"))
    if training.select("label").distinct().count() < 2:
        return _make_sql_model("previous_share AS probability")
    stages = [
        VectorAssembler(
            inputCols=["previous_share", "long_run_share"], outputCol="features"
        ),
        LogisticRegression(probabilityCol="chances", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training)


def _make_sql_model(select_expr: str) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_expr} FROM __THIS__")]
    )


def _lookback_window(window: WindowSpec, lookback: int | None) -> WindowSpec:
    """Return a frame of the ``lookback`` rows before the current row, or all of them if None."""
    return window.rowsBetween(-lookback if lookback else Window.unboundedPreceding, -1)
