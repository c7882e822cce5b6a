"""First-come, first-served resolution of conflicting claims.

A claimant claims one ``value`` for each of its ``slot``s. Claimants are processed in order, and
each is admitted unless an admitted claimant holds a different value in one of its slots. Rejected
claimants do not block others. The rule is sequential, and dependency chains can be arbitrarily
long. It is parallelised in three steps:

1. Slots with a single distinct value cannot cause a rejection, and are dropped.
2. The remaining claims form groups that share no slot, which are resolved in parallel.
3. A large group is split, in claimant order, into stages of bounded size. Each stage reads only its
   own claims and the holders of its slots, which earlier stages forward to it.

After 1, 2, 4, ... stages, a join rejects all later claimants that conflict with admitted ones, and
the remainder is regrouped. This resolves hot slots quickly, and rewrites the rest of a long chain
only a logarithmic number of times.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.operators.components import connected_components
from starloom.operators.merge import union_by_name
from starloom.operators.skew import lookup_join
from starloom.operators.windows import (
    lead,
    with_window_measures,
    row_number,
    with_key_totals,
)
from starloom.schemas import schema
from starloom.session import get_tuning_option
from starloom.sources.scratch import Scratch, materialize


def find_rejected_claimants(
    claims: DataFrame, claimant: str, turn: Sequence[str]
) -> DataFrame:
    """Return each rejected ``claimant`` and the claimant it was ``blocked_by``.

    ``blocked_by`` is the earliest admitted claimant that it conflicts with. ``turn`` lists the
    columns that order the claimants, and must include ``claimant``.
    """
    max_task_rows = get_tuning_option(claims.sparkSession, "taskGraphRows")
    rejections, n_stages = [], 1
    with Scratch() as scratch:
        pending = claims.select(*turn, "slot", "value")
        while True:
            grouped = _with_group(
                scratch.keep(_filter_conflicting_claims(pending)), claimant
            )
            staged, read_stage = scratch.keep_split(
                _with_stage(grouped, claimant, turn, max_task_rows), "stage"
            )
            last_stage = staged.agg(F.max("stage")).first()[0] or 0
            if last_stage == 0:
                rejections.append(
                    materialize(_resolve_sequentially(staged, claimant, turn))
                )
                return union_by_name(*rejections)
            head, tail = staged.where(f"stage < {n_stages}"), staged.where(
                f"stage >= {n_stages}"
            )
            rejections.append(
                materialize(_resolve_stages(head, read_stage, claimant, turn, scratch))
            )
            if last_stage < n_stages:
                return union_by_name(*rejections)
            admitted = lookup_join(head, rejections[-1], claimant, "left_anti")
            rejections.append(
                materialize(_find_blocked_claimants(tail, admitted, claimant, turn))
            )
            pending = lookup_join(tail, rejections[-1], claimant, "left_anti").drop(
                "group", "stage"
            )
            n_stages *= 2


def _filter_conflicting_claims(claims: DataFrame) -> DataFrame:
    bounds = {"least": F.min("value"), "greatest": F.max("value")}
    return (
        with_key_totals(claims, "slot", bounds).where("least != greatest").drop(*bounds)
    )


def _with_group(claims: DataFrame, claimant: str) -> DataFrame:
    # Linking claimants to one hub per slot gives the same components as linking all pairs.
    hubs = claims.groupBy("slot").agg(F.min(claimant).alias("hub"))
    edges = lookup_join(claims, hubs, "slot").select(claimant, "hub")
    return lookup_join(
        claims, connected_components(edges).toDF(claimant, "group"), claimant
    )


def _with_stage(
    claims: DataFrame, claimant: str, turn: Sequence[str], limit: int
) -> DataFrame:
    """Split each group into stages of ``limit`` claims; a claimant's first claim sets its stage."""
    numbered = with_window_measures(claims, "group", turn, {"stage": row_number()})
    first_position = {"first_place": F.min("stage")}
    return with_key_totals(numbered, claimant, first_position, like=claims).selectExpr(
        *claims.columns, f"(first_place - 1) div {limit} AS stage"
    )


def _resolve_stages(
    claims: DataFrame,
    stage: Callable[[int], DataFrame],
    claimant: str,
    turn: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Resolve stages in order, forwarding each slot's holder to the next stage using that slot."""
    slot_stages = claims.select("slot", "stage").distinct()
    routes = with_window_measures(
        slot_stages, "slot", ["stage"], {"next_stage": lead("stage")}, like=claims
    )
    routes, read_routes = scratch.keep_split(routes, "stage")
    successors = routes.groupBy("stage").agg(F.collect_set("next_stage")).collect()
    rejections, forwarded = [], defaultdict(list)
    for stage_id, next_stages in sorted(successors):
        # Forwarded holders sort first and never conflict with each other, so they are readmitted.
        stage_claims = union_by_name(stage(stage_id), *forwarded.pop(stage_id, []))
        rejections.append(
            scratch.keep(_resolve_sequentially(stage_claims, claimant, turn))
        )
        if next_stages:
            admitted = lookup_join(stage_claims, rejections[-1], claimant, "left_anti")
            first_holder = F.min(F.struct(*turn, "value", "group")).alias("holder")
            holders = (
                admitted.groupBy("slot").agg(first_holder).select("slot", "holder.*")
            )
            routed_holders = holders.join(read_routes(stage_id).dropna(), "slot")
            _, read_holders = scratch.keep_split(routed_holders, "next_stage")
            for next_stage in next_stages:
                forwarded[next_stage].append(read_holders(next_stage))
    return union_by_name(*rejections)


def _find_blocked_claimants(
    claims: DataFrame, admitted: DataFrame, claimant: str, turn: Sequence[str]
) -> DataFrame:
    holders = admitted.groupBy("slot").agg(
        F.min(F.struct(*turn, "value")).alias("holder")
    )
    return (
        lookup_join(claims, holders, "slot")
        .where("value != holder.value")
        .groupBy(claimant)
        .agg(F.expr(f"min(holder).{claimant} AS blocked_by"))
    )


def _resolve_sequentially(
    claims: DataFrame, claimant: str, turn: Sequence[str]
) -> DataFrame:
    """Return the rejections in groups of bounded size, streaming each in order through one task."""
    claimant_type = claims.schema[claimant].dataType
    output_schema = schema(**{claimant: claimant_type, "blocked_by": claimant_type})
    arrow_schema = to_arrow_schema(output_schema)

    def find_rejections(group):
        held, holders = {}, {}
        for position, (claimant_id, own_claims) in enumerate(
            groupby(group, itemgetter(claimant))
        ):
            requested = {claim["slot"]: claim["value"] for claim in own_claims}
            blockers = [
                holders[slot] for slot, v in requested.items() if held.get(slot, v) != v
            ]
            if blockers:
                yield {claimant: claimant_id, "blocked_by": min(blockers)[1]}
                continue
            holders.update(
                (slot, (position, claimant_id))
                for slot in requested
                if slot not in held
            )
            held.update(requested)

    def resolve_partition(batches):
        rows = (claim for batch in batches for claim in batch.to_pylist())
        groups = groupby(rows, itemgetter("group"))
        rejections = (
            rejection for _, group in groups for rejection in find_rejections(group)
        )
        while chunk := list(islice(rejections, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        claims.repartition("group")
        .sortWithinPartitions("group", *turn)
        .select("group", claimant, "slot", "value")
        .mapInArrow(resolve_partition, output_schema)
    )
