"""Revenue reports.

``sales`` is one row per fact with its ``region``, from either ``star.attributed_orders`` or
``star.facts_with_region``. Each report aggregates first, so its window functions process only
totals per region, month, store or day, regardless of order volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import OPEN_END, revenue_cents
from starloom.operators.intervals import interval_join
from starloom.operators.skew import lookup_join, filter_to_batch_keys, aggregate_per_key
from starloom.operators.windows import (
    with_window_measures,
    row_number,
    lag,
    running_min,
    running_sum,
)
from starloom.plans.conflicts import stored_versions
from starloom.plans.star import current_orders, join_customer_version
from starloom.schemas import CHANGE_FIELDS, VERSION_ORDER
from starloom.sources.scratch import materialize_unless_small


def _total_exprs() -> list[Column]:
    return [F.expr("count(*) AS orders"), F.expr("sum(revenue_cents) AS revenue_cents")]


def _sum_exprs(*columns: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def _with_revenue_rank(totals: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``revenue_rank``, the dense rank by descending revenue within each partition."""
    window = Window.partitionBy(*partition_cols).orderBy(F.desc("revenue_cents"))
    return totals.withColumn("revenue_rank", F.dense_rank().over(window).cast("long"))


def regional_ranking(sales: DataFrame) -> DataFrame:
    """Rank regions by revenue, sorted by rank and name. The window has only one row per region."""
    return _with_revenue_rank(sales.groupBy("region").agg(*_total_exprs())).orderBy(
        "revenue_rank", "region"
    )


def monthly_ranking(sales: DataFrame) -> DataFrame:
    """Rank regions within each month, with their revenue share and month-over-month change."""
    grouped = sales.groupBy(
        F.expr("trunc(order_date, 'month') AS month_start"), "region"
    )
    window_sql = "OVER (PARTITION BY region ORDER BY month_start)"
    return _with_revenue_rank(grouped.agg(*_total_exprs()), "month_start").selectExpr(
        "*",
        """try_divide(revenue_cents, sum(revenue_cents) OVER (PARTITION BY month_start))
           AS revenue_share""",
        f"""revenue_cents - if(add_months(lag(month_start) {window_sql}, 1) = month_start,
                               lag(revenue_cents) {window_sql}, 0) AS change_cents""",
    )


def revenue_cube(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals for every subset of year, region, category and store.

    ``rolled_up`` is the grouping ID: one bit per rolled-up attribute, with year most significant.
    Facts are pre-aggregated to the finest grain before the cube expands each row 16 times.
    """
    attributes = ["calendar_year", "region", "category", "store_id"]
    base_totals = (
        lookup_join(sales, products, "product_id", "left")
        .withColumn("calendar_year", F.year("order_date"))
        .groupBy(*attributes)
        .agg(*_total_exprs(), F.expr("sum(quantity) AS units"))
    )
    measures = ["orders", "units", "revenue_cents"]
    return (
        base_totals.cube(*attributes)
        .agg(F.expr("int(grouping_id()) AS rolled_up"), *_sum_exprs(*measures))
        .select("rolled_up", *attributes, *measures)
    )


def top_products(sales: DataFrame, products: DataFrame, max_rank: int) -> DataFrame:
    """Return each region's products with a revenue rank of at most ``max_rank``."""
    totals = sales.groupBy("region", "product_id").agg(
        *_total_exprs(), F.expr("count(DISTINCT customer_id) AS customers")
    )
    top_ranked = _with_revenue_rank(totals, "region").filter(
        F.col("revenue_rank") <= max_rank
    )
    return lookup_join(top_ranked, products, "product_id", "left").select(
        "region",
        "product_id",
        "category",
        "orders",
        "customers",
        "revenue_cents",
        "revenue_rank",
    )


def attribution_shift(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate revenue by the customer's region on the order date and their latest region."""
    latest_region = F.max_by("region", "valid_from").alias("latest_region")
    customer_regions = history.groupBy("customer_id").agg(latest_region)
    return (
        sales.groupBy("customer_id", F.expr("region AS order_region"))
        .agg(*_total_exprs())
        .join(customer_regions, "customer_id")
        .groupBy("order_region", "latest_region")
        .agg(
            *_sum_exprs("orders"),
            F.expr("count(*) AS customers"),
            *_sum_exprs("revenue_cents"),
        )
    )


def daily_totals(sales: DataFrame, group_col: str) -> DataFrame:
    """Return the order count and revenue per ``group_col`` and order date."""
    return sales.groupBy(group_col, "order_date").agg(*_total_exprs())


def store_trend(
    orders: DataFrame, stores: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily revenue per known store, with rolling sums over ``window_days`` calendar days."""
    daily = daily_totals(
        orders.withColumn("revenue_cents", revenue_cents()), "store_id"
    )
    window = Window.partitionBy("store_id").orderBy(F.unix_date("order_date"))
    rolling_sums = [
        F.sum("revenue_cents")
        .over(window.rangeBetween(1 - n, 0))
        .alias(f"revenue_{n}d_cents")
        for n in window_days
    ]
    return lookup_join(daily, stores, "store_id").select(
        "store_id", "order_date", "store_name", "orders", "revenue_cents", *rolling_sums
    )


def customer_statements(versions: DataFrame) -> DataFrame:
    """Return each customer's current orders with a sequence number and running revenue."""
    orders = current_orders(versions).select(
        "order_id", "customer_id", "order_date", revenue_cents().alias("cents")
    )
    measures = {
        "order_seq": row_number(),
        "running_revenue_cents": running_sum("cents"),
        "previous_date": lag("order_date"),
    }
    return (
        with_window_measures(
            materialize_unless_small(orders, versions),
            "customer_id",
            ["order_date", "order_id"],
            measures,
        )
        .withColumn("days_since_previous", F.datediff("order_date", "previous_date"))
        .drop("cents", "previous_date")
    )


def look_up_orders(
    versions: DataFrame, history: DataFrame, order_ids: str | DataFrame
) -> DataFrame:
    """Look up date, quantity and region for one order ID or a DataFrame's ``order_id`` values."""
    if isinstance(order_ids, str):
        requested_ids = versions.sparkSession.sql(
            "SELECT :id AS order_id", {"id": order_ids}
        )
        matched_versions = versions.filter(F.col("order_id") == order_ids)
    else:
        requested_ids = (
            order_ids.select("order_id").filter("order_id IS NOT NULL").distinct()
        )
        matched_versions = stored_versions(versions, order_ids)
    orders = materialize_unless_small(current_orders(matched_versions), versions)
    facts = join_customer_version(
        orders, filter_to_batch_keys(history, orders, "customer_id")
    )
    return requested_ids.join(facts, "order_id", "left").selectExpr(
        "order_id", "region IS NOT NULL AS found", "order_date", "quantity", "region"
    )


def point_in_time_rankings(
    versions: DataFrame, history: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the regional ranking as of the first day of each month from ``start`` to ``end``.

    Reports are indexed from 0. Order versions and customer intervals are each tagged with the
    range of reports in which they were effective, then joined once. Only the totals per region and
    range are exploded into individual reports, so cost is nearly independent of the report count.
    """
    num_reports = (end.year - start.year) * 12 + end.month - start.month + 1
    month_offset = (
        f"(year(loaded_at) - {start.year}) * 12 + month(loaded_at) - {start.month}"
    )

    def with_first_report(df: DataFrame) -> DataFrame:
        indexed = df.withColumn("report", F.expr(f"greatest({month_offset} + 1, 0)"))
        return indexed.filter(F.col("report") < num_reports)

    history = with_first_report(history)
    joined = interval_join(
        _orders_by_report(with_first_report(versions), num_reports),
        _intervals_by_report(history, num_reports),
        key="customer_id",
        at="order_date",
        bounds=("valid_from", "valid_to"),
        like=versions,
        condition="current_from <= known_to AND known_from <= current_to",
        starts=history,
    )
    totals = (
        joined.groupBy(
            "region",
            F.expr("greatest(current_from, known_from) AS first_report"),
            F.expr("least(current_to, known_to) AS last_report"),
        )
        .agg(*_total_exprs())
        .withColumn("report", F.expr("explode(sequence(first_report, last_report))"))
        .groupBy(
            F.add_months(F.lit(start.replace(day=1)), "report").alias("as_of"), "region"
        )
        .agg(*_sum_exprs("orders", "revenue_cents"))
    )
    return _with_revenue_rank(totals, "as_of")


def _orders_by_report(versions: DataFrame, num_reports: int) -> DataFrame:
    """Return each order's current version for the reports ``current_from`` to ``current_to``."""
    version = F.struct(
        *VERSION_ORDER,
        "customer_id",
        "order_date",
        revenue_cents().alias("revenue_cents"),
    )
    window_sql = "OVER (PARTITION BY order_id ORDER BY report)"

    def compute_effective_ranges(df: DataFrame) -> DataFrame:
        # Grouping leaves at most one row per order and report, which bounds the window size.
        latest = df.groupBy("order_id", "report").agg(F.max(version).alias("version"))
        return latest.selectExpr(
            "order_id",
            f"max(version) {window_sql} AS version",
            "report AS current_from",
            f"lead(report, 1, {num_reports}) {window_sql} - 1 AS current_to",
        )

    orders = aggregate_per_key(versions, "order_id", compute_effective_ranges)
    return orders.select("*", "version.*").drop("version", *VERSION_ORDER)


def _intervals_by_report(history: DataFrame, num_reports: int) -> DataFrame:
    """Return each customer interval as known in the reports ``known_from`` to ``known_to``.

    A record's ``valid_to`` can only move earlier in later reports, so each value applies to one
    contiguous range of reports.
    """
    next_starts = {
        f"end_{n}": running_min(
            F.expr(f"if(report <= {n}, valid_from, NULL)"), own_row=False
        )
        for n in range(num_reports)
    }
    end_dates_sql = ", ".join(
        f"least({name}, DATE '{OPEN_END}')" for name in next_starts
    )
    with_sort_key = history.withColumn("age", F.expr("-unix_date(valid_from)"))
    return (
        with_window_measures(with_sort_key, "customer_id", ["age"], next_starts)
        .selectExpr(*CHANGE_FIELDS, "report", f"array({end_dates_sql}) AS ends")
        .selectExpr(
            "*",
            f"explode(array_distinct(slice(ends, report + 1, {num_reports}))) AS valid_to",
        )
        .selectExpr(
            *CHANGE_FIELDS,
            "valid_to",
            "greatest(report, int(array_position(ends, valid_to)) - 1) AS known_from",
            f"{num_reports} - int(array_position(reverse(ends), valid_to)) AS known_to",
        )
    )
