"""Jobs that modify stored tables. Each job commits its writes atomically."""

from starloom.warehouse.batches import Batch, csv_batch, delivery_batches
from starloom.warehouse.layers import Warehouse
from starloom.warehouse.loader import BatchRefused, Loader, LoadResult

__all__ = [
    "Batch",
    "BatchRefused",
    "LoadResult",
    "Loader",
    "Warehouse",
    "csv_batch",
    "delivery_batches",
]
