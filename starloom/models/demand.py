"""Order count models: a daily forecast per region and a month-end nowcast per store."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import loaded_before
from starloom.sources.scratch import materialize

_LEVEL_DAYS = 28
# Exactly 52 weeks, so that weekdays align year over year.
_YEAR_DAYS = 364
# Pseudo-count that shrinks ratios towards 1, as if this many orders had shown no effect.
_PRIOR_ORDERS = 50

# Arrival delays are estimated from a year of orders old enough that nearly all have arrived.
_SETTLING_DAYS = 90


def forecast_regions(sales: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Forecast each region's daily orders from ``start``, alongside the actuals.

    The forecast is the product of the region's recent daily level, a weekday factor and a seasonal
    factor from the same weeks last year. Both factors are pooled across regions, which stabilises
    them for small regions. Only facts dated before ``start`` are used for fitting.
    ``baseline_orders`` is the simple mean of the last eight weeks.
    """
    daily_counts = materialize(
        sales.groupBy(
            "region", F.expr(f"datediff(order_date, DATE '{start}') AS day")
        ).count()
    )

    def sum_orders(lower: int, upper: int, condition: str = "true") -> str:
        return f"coalesce(sum(if(day >= {lower} AND day < {upper} AND {condition}, count, 0)), 0)"

    last_year_base, last_year_horizon, *by_weekday = daily_counts.selectExpr(
        sum_orders(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS),
        sum_orders(-_YEAR_DAYS, min(horizon_days - _YEAR_DAYS, 0)),
        *[sum_orders(-_YEAR_DAYS, 0, f"pmod(day, 7) = {n}") for n in range(7)],
    ).first()
    last_year_horizon *= _LEVEL_DAYS / min(horizon_days, _YEAR_DAYS)
    seasonality = (last_year_horizon + _PRIOR_ORDERS) / (last_year_base + _PRIOR_ORDERS)
    # Ignore extreme ratios: a business ramping up a year ago shows growth, not seasonality.
    seasonality = seasonality if 2 / 3 <= seasonality <= 3 / 2 else 1.0
    smoothed_mean = sum(by_weekday) / 7 + _PRIOR_ORDERS
    factors = ", ".join(
        f"{seasonality * (n + _PRIOR_ORDERS) / smoothed_mean}D" for n in by_weekday
    )

    return (
        daily_counts.filter("day < 0")
        .groupBy("region")
        .agg(
            F.expr(f"{sum_orders(-_LEVEL_DAYS, 0)} / {_LEVEL_DAYS} AS level"),
            F.expr(f"{sum_orders(-56, 0)} / 56 AS baseline_orders"),
        )
        .withColumn("day", F.expr(f"explode(sequence(0, {horizon_days - 1}))"))
        .join(daily_counts, ["region", "day"], "left")
        .selectExpr(
            "region",
            f"date_add(DATE '{start}', day) AS order_date",
            "coalesce(count, 0) AS actual_orders",
            f"level * array({factors})[day % 7] AS forecast_orders",
            "baseline_orders",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the baseline."""
    return forecast.selectExpr(
        "sum(abs(forecast_orders - actual_orders)) AS forecast_error",
        "sum(abs(baseline_orders - actual_orders)) AS baseline_error",
    )


def nowcast_stores(versions: DataFrame, month: date) -> DataFrame:
    """Estimate each store's final order count for ``month`` from the data loaded by month end.

    An order that takes d days to arrive is known at month end unless it falls in the last d days.
    Averaging that probability over a store's past orders gives its reporting completeness, which
    is shrunk towards that of all stores. ``final_orders`` is the actual count, for comparison.
    """
    start = month.replace(day=1)
    n_days = monthrange(month.year, month.month)[1]
    end = start + timedelta(n_days)
    cutoff = end - timedelta(_SETTLING_DAYS)
    in_month = f"order_date >= DATE '{start}' AND order_date < DATE '{end}'"
    in_history = f"known AND order_date BETWEEN DATE '{cutoff - timedelta(365)}' AND DATE '{cutoff}'"
    days_known = f"least(greatest({n_days} - datediff(date(loaded_at), order_date), 0), {n_days})"

    first_arrival = F.struct(
        "loaded_at", "updated_at", "batch_hash", "store_id", "order_date"
    )
    store_stats = materialize(
        versions.groupBy("order_id")
        .agg(F.min(first_arrival).alias("first"))
        .select("first.*")
        .withColumn("known", loaded_before(end))
        .groupBy("store_id")
        .agg(
            F.expr(f"count_if({in_month} AND known) AS known_orders"),
            F.expr(f"count_if({in_month}) AS final_orders"),
            F.expr(f"count_if({in_history}) AS past_orders"),
            F.expr(f"sum(if({in_history}, {days_known}, 0)) AS past_days_known"),
        )
    )
    total_orders, total_days = (
        store_stats.groupBy().sum("past_orders", "past_days_known").first()
    )
    overall_completeness = ((total_days or 0) / n_days + 1) / ((total_orders or 0) + 1)
    smoothed_known = (
        f"past_days_known / {n_days} + {_PRIOR_ORDERS * overall_completeness}D"
    )
    completeness = f"({smoothed_known}) / (past_orders + {_PRIOR_ORDERS})"
    return store_stats.filter("known_orders > 0").selectExpr(
        "store_id",
        "known_orders",
        "final_orders",
        f"known_orders / least({completeness}, 1) AS estimated_orders",
    )
