"""A persisted Bloom filter of known order IDs that lets most new orders skip the conflict check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import bloom
from starloom.sources.published import Snapshot, Table, TableSet

BLOOM_FILTER_TABLE = "order_id_filter"


class OrderIdBloomFilter(TableSet):
    """A Bloom filter of order IDs, using about three bytes per ID."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {BLOOM_FILTER_TABLE: Table(bloom.FILTER_SCHEMA)})

    def rebuild(self, versions: DataFrame, capacity: int | None = None) -> None:
        """Rebuild from the raw layer, sized for ``capacity`` orders (default: the row count)."""
        num_words = max((capacity or versions.count()) // bloom.KEYS_PER_WORD, 1024)
        with self.draft() as draft:
            draft.replace(
                BLOOM_FILTER_TABLE, bloom.build_filter(versions, "order_id", num_words)
            )
            draft.marks["words"] = num_words

    def add(self, versions: DataFrame) -> None:
        """Add a batch's order IDs. Beyond capacity, false positives rise until the next rebuild."""
        with self.draft() as draft:
            batch_filter = bloom.build_filter(versions, "order_id", _word_count(draft))
            draft.replace(
                BLOOM_FILTER_TABLE,
                bloom.merge_filters(draft.read(BLOOM_FILTER_TABLE), batch_filter),
            )

    def screen(self, feed: DataFrame) -> DataFrame:
        """Return each order ID's feed row count and ``maybe_stored`` (false if definitely new)."""
        snapshot = self.snapshot()
        ids = (
            feed.filter("order_id != ''")
            .groupBy("order_id")
            .agg(F.expr("count(*) AS feed_rows"))
        )
        num_words = _word_count(snapshot)
        return bloom.probe_filter(
            ids,
            "order_id",
            snapshot.read(BLOOM_FILTER_TABLE),
            num_words,
            "maybe_stored",
        )


def _word_count(snapshot: Snapshot) -> int:
    if "words" not in snapshot.marks:
        raise ValueError("The summary has not been built yet")
    return snapshot.marks["words"]
