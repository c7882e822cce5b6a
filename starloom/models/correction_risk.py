"""Predict which new orders will be corrected, so that their revenue can be marked provisional.

The model is a scorecard, i.e. naive Bayes in log-odds: each feature of an order's first version
adds its weight of evidence to the base log-odds. Training is a single grouped count, so it is
exact and deterministic at any scale, and the weights are directly interpretable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import lookup_join
from starloom.operators.windows import lead, with_window_measures, lag
from starloom.plans.order_history import distinct_versions
from starloom.schemas import VERSION_KEY
from starloom.sources.scratch import materialize

CORRECTION_WINDOW_DAYS = 30

FEATURES = {
    "store": "store_id",
    "hour": "hour(updated_at)",
    "quantity": "floor(log(1.5, greatest(quantity, 1)))",
    # A misplaced decimal point shows up as a large price that ends in a zero.
    "price": "(floor(ln(greatest(unit_price_cents, 1))), unit_price_cents % 10 = 0)",
}
# Pseudo-count of orders at the base rate added to each feature value, to smooth rare values.
_PRIOR_ORDERS = 40


def first_versions(versions: DataFrame) -> DataFrame:
    """Return each order's first version and whether it was ``corrected`` within the window."""
    neighbours = {"earlier": lag("updated_at"), "later": lead("updated_at")}
    within_window = f"later - updated_at <= INTERVAL {CORRECTION_WINDOW_DAYS} DAYS"
    return (
        with_window_measures(
            versions, "order_id", ["updated_at"], neighbours, collapse=distinct_versions
        )
        .filter("earlier IS NULL")
        .selectExpr(
            *VERSION_KEY, "now.*", f"coalesce({within_window}, false) AS corrected"
        )
        .drop("order_date", "customer_id", "product_id")
    )


@dataclass(frozen=True)
class Scorecard:
    """The base correction rate and a ``weight`` for each feature (``trait``) and ``value``."""

    base_rate: float
    weights: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> "Scorecard":
        """Fit the scorecard on first versions whose correction window has closed."""
        feature_exprs = [f"string({sql}) AS {name}" for name, sql in FEATURES.items()]
        features = orders.selectExpr("corrected", *feature_exprs)
        counts = materialize(
            features.unpivot("corrected", list(FEATURES), "trait", "value")
            .groupBy("trait", "value")
            .agg(
                F.expr("count(*) AS orders"),
                F.expr("count_if(corrected) AS corrections"),
            )
        )
        totals = (
            counts.filter("trait = 'hour'")
            .groupBy()
            .sum("orders", "corrections")
            .first()
        )
        base_rate = ((totals[1] or 0) + 0.5) / ((totals[0] or 0) + 1)
        smoothed_rate = (
            f"(corrections + {_PRIOR_ORDERS * base_rate}D) / (orders + {_PRIOR_ORDERS})"
        )
        weight = f"{_log_odds(smoothed_rate)} - {_log_odds(f'{base_rate}D')}"
        return cls(
            base_rate, counts.selectExpr("trait", "value", f"{weight} AS weight")
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of a correction. Unseen feature values get zero weight."""
        scored = orders.selectExpr(
            "*", f"{_log_odds(f'{self.base_rate}D')} AS evidence"
        )
        for name, sql in FEATURES.items():
            value = F.expr(f"string({sql})")
            scored = lookup_join(
                scored.withColumn("value", value),
                self.weights.filter(f"trait = '{name}'"),
                "value",
                "left",
                like=orders.withColumn("value", value),
            ).selectExpr(*orders.columns, "evidence + coalesce(weight, 0) AS evidence")
        return scored.selectExpr(*orders.columns, "1 / (1 + exp(-evidence)) AS risk")


def _log_odds(probability: str) -> str:
    return f"ln(({probability}) / (1 - ({probability})))"


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, the mean risk and the observed correction rate.

    Risks are binned to four decimals, which bounds the number of rows to rank.
    """
    bins = scored.groupBy(F.expr("int(risk * 10000) AS bin")).agg(
        F.expr("double(count_if(corrected)) AS hits"),
        F.expr("double(count_if(NOT corrected)) AS misses"),
        F.expr("sum(risk) AS risk"),
    )
    ranked = bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY bin) - misses / 2 AS beaten"
    )
    return ranked.selectExpr(
        "bigint(sum(hits + misses)) AS orders",
        "try_divide(sum(hits * beaten), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(risk) / sum(hits + misses) AS mean_risk",
        "sum(hits) / sum(hits + misses) AS corrected_share",
    )
