"""Net sales: current orders, excluding deleted orders and returned units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.skew import filter_to_batch_keys
from starloom.plans.conflicts import stored_versions
from starloom.plans.star import current_orders
from starloom.schemas import INPUT_TABLES, INT, LONG, TEXT, schema
from starloom.sources.published import Draft, Table, TableSet

EVENTS = "raw.reversals"
NET_SALES = "marts.net_sales"


def compute_net_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each current order with its returned quantity, net revenue and ``deleted`` flag.

    Events are deduplicated, and returns are capped at the order's quantity. A delete applies only
    until a newer version of the order supersedes it.
    """
    adjustments = (
        events.filter("order_id IS NOT NULL AND occurred_at IS NOT NULL")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.expr("max(if(kind = 'delete', occurred_at, NULL)) AS deleted_at"),
            F.expr(
                "sum(if(kind = 'return' AND quantity > 0, quantity, 0)) AS returned"
            ),
        )
    )
    returned_quantity_sql = "greatest(least(coalesce(returned, 0), quantity), 0)"
    return orders.join(adjustments, "order_id", "left").selectExpr(
        "order_id",
        "quantity",
        f"int({returned_quantity_sql}) AS returned_quantity",
        f"(quantity - {returned_quantity_sql}) * unit_price_cents AS net_revenue_cents",
        "coalesce(deleted_at >= updated_at, false) AS deleted",
    )


class NetSales(TableSet):
    """A stored net sales table. The raw layer, ``versions``, is treated as read-only.

    All events are retained, so an event may arrive before or after its order.
    """

    def __init__(self, spark: SparkSession, root: str):
        table_schema = schema(
            order_id=TEXT, quantity=INT, returned_quantity=INT, net_revenue_cents=LONG
        )
        tables = {
            EVENTS: Table(INPUT_TABLES["order_reversals"]),
            NET_SALES: Table(table_schema, key=("order_id",)),
        }
        super().__init__(spark, root, tables)

    def orders(self) -> DataFrame:
        return self.read(NET_SALES)

    def rebuild(self, versions: DataFrame) -> None:
        """Recompute every order using all stored events."""
        with self.draft() as draft:
            net_orders = compute_net_orders(
                current_orders(versions), draft.read(EVENTS)
            )
            draft.replace(NET_SALES, net_orders.filter("NOT deleted"))

    def apply_events(self, versions: DataFrame, events: DataFrame) -> None:
        """Append delete and return events, then delete or update the affected orders."""
        with self.draft() as draft:
            _recompute(draft, versions, draft.append(EVENTS, events))

    def apply_versions(self, versions: DataFrame, new_versions: DataFrame) -> None:
        """Recompute the orders in ``new_versions``, which ``versions`` must already include."""
        with self.draft() as draft:
            _recompute(draft, versions, new_versions)


def _recompute(draft: Draft, versions: DataFrame, changes: DataFrame) -> None:
    orders = current_orders(stored_versions(versions, changes))
    events = filter_to_batch_keys(draft.read(EVENTS), changes, "order_id")
    draft.upsert(NET_SALES, compute_net_orders(orders, events), delete_where="deleted")
