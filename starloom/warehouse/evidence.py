"""Input file lineage and integrity checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import lookup_join
from starloom.plans.uploads import upload_files, with_batch_hash
from starloom.sources.folders import list_files, with_sha256
from starloom.sources.scratch import materialize
from starloom.warehouse.layers import INPUT_FILES, Warehouse, record_inputs


def record_uploads(warehouse: Warehouse, uploads: DataFrame) -> None:
    """Record the files of all uploads, valid or not, as ``sales/<name>`` and ``changes/<name>``."""
    files = upload_files(
        with_batch_hash(uploads), "upload_id", "batch_hash", folder="kind"
    )
    with warehouse.draft() as draft:
        record_inputs(draft, files)


def audit_input_files(warehouse: Warehouse, landing: DataFrame | str) -> DataFrame:
    """Check every recorded file against a folder or a DataFrame of ``path`` and ``sha256``.

    A file is ``intact`` if its checksum matches at the recorded path, ``elsewhere`` if it matches
    only at other paths, and ``lost`` otherwise. ``found_at`` is the recorded path if intact, or the
    first matching path in sort order. For a folder, recorded paths may be relative or absolute.
    """
    if isinstance(landing, DataFrame):
        listing = materialize(
            landing.selectExpr("path", "sha256", "array(path) AS names")
        )
    else:
        files = with_sha256(list_files(warehouse.spark, landing))
        listing = materialize(
            files.selectExpr("path", "sha256", "array(path, location) AS names")
        )
    path_lookup = listing.selectExpr(
        "explode(names) AS path", "sha256", "true AS intact"
    )
    checksum_lookup = listing.groupBy("sha256").agg(F.min("path").alias("least_path"))
    recorded = warehouse.read(INPUT_FILES)
    joined = lookup_join(recorded, path_lookup, ["path", "sha256"], "left")
    return lookup_join(
        joined, checksum_lookup, "sha256", "left", like=recorded
    ).selectExpr(
        "upload_id",
        "path",
        "sha256",
        "batch_hash",
        "if(intact, 'intact', if(least_path IS NULL, 'lost', 'elsewhere')) AS status",
        "if(intact, path, least_path) AS found_at",
    )
