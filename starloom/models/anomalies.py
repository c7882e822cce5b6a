"""Anomaly detection for incoming orders that are valid but deviate from historical sales.

Scores are z-scores on a log scale. A price is compared with its product's baseline, falling back to
the category's while the product has few sales; the median and interquartile range keep the baseline
robust to past data entry errors. A quantity is anomalous only if it is high for the product, the
store and the customer alike, since any one of them can explain it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import lookup_join
from starloom.sources.scratch import default_result_scratch

ANOMALY_THRESHOLD = 4.0

_QUANTITY_SCOPES = ["product_id", "store_id", "customer_id"]
_MIN_ORDERS = 5
# Lower bounds on the spread, so a small change is not flagged when the history has no variance.
_MIN_PRICE_SPREAD = 0.15
_MIN_QUANTITY_SPREAD = 0.5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_LOG_PRICE = "ln(greatest(unit_price_cents, 1))"
_LOG_QUANTITY = "ln(greatest(quantity, 1))"


@dataclass(frozen=True)
class OrderProfiles:
    """Baselines for ``prices`` per product, and ``quantities`` per product, store and customer."""

    prices: DataFrame
    quantities: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame, products: DataFrame) -> "OrderProfiles":
        """Fit the baselines on current orders. ``orders`` is read several times."""
        profiles = [_price_profiles(orders, products)]
        profiles += [_quantity_profiles(orders, key) for key in _QUANTITY_SCOPES]
        prices, *quantities = default_result_scratch.keep_all(*profiles)
        return cls(prices, dict(zip(_QUANTITY_SCOPES, quantities)))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``usual_price_cents``, ``score``, ``is_anomaly`` and, for an anomaly, the ``reason``.

        A row with no matching baseline scores 0.
        """
        enriched = lookup_join(orders, self.prices, "product_id", "left")
        for key, profiles in self.quantities.items():
            enriched = lookup_join(enriched, profiles, key, "left", like=orders)
        quantity_z_scores = ", ".join(
            f"({_LOG_QUANTITY} - by_{key}.centre) / by_{key}.spread"
            for key in self.quantities
        )
        return (
            enriched.selectExpr(
                *orders.columns,
                "int(rint(exp(price.centre))) AS usual_price_cents",
                f"coalesce(({_LOG_PRICE} - price.centre) / price.spread, 0) AS price_gap",
                f"coalesce(least({quantity_z_scores}), 0) AS quantity_gap",
            )
            .withColumn("score", F.expr("greatest(abs(price_gap), quantity_gap)"))
            .selectExpr(
                *orders.columns,
                "usual_price_cents",
                "score",
                f"score >= {ANOMALY_THRESHOLD} AS is_anomaly",
                f"""CASE WHEN score < {ANOMALY_THRESHOLD} THEN NULL
                         WHEN score = quantity_gap THEN 'high_quantity'
                         WHEN price_gap > 0 THEN 'high_price'
                         ELSE 'low_price' END AS reason""",
            )
        )


def _price_profiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    sales = lookup_join(
        orders.filter("unit_price_cents > 0"), products, "product_id", "left"
    )

    def aggregate_by(key: str) -> DataFrame:
        spread = f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, {_MIN_PRICE_SPREAD})"
        return (
            sales.groupBy(key)
            .agg(
                F.expr("count(*) AS orders"),
                F.approx_percentile(F.expr(_LOG_PRICE), [0.25, 0.5, 0.75], 200).alias(
                    "quartiles"
                ),
            )
            .filter(f"orders >= {_MIN_ORDERS}")
            .selectExpr(
                key, f"struct(quartiles[1] AS centre, {spread} AS spread) AS by_{key}"
            )
        )

    return (
        products.join(aggregate_by("category"), "category")
        .join(aggregate_by("product_id"), "product_id", "full")
        .selectExpr("product_id", "coalesce(by_product_id, by_category) AS price")
    )


def _quantity_profiles(orders: DataFrame, key: str) -> DataFrame:
    spread = f"greatest(stddev({_LOG_QUANTITY}), {_MIN_QUANTITY_SPREAD})"
    return (
        orders.groupBy(key)
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(
                f"struct(avg({_LOG_QUANTITY}) AS centre, {spread} AS spread) AS by_{key}"
            ),
        )
        .filter(f"orders >= {_MIN_ORDERS}")
        .drop("orders")
    )
