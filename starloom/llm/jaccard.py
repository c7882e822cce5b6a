"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

The join is partitioned vertically, following Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics" (ICDE 2017). Pivots split the global shingle order into
fragments, and therefore each set into segments. A pair's overlap is counted per fragment, and the
partial counts are summed.

Candidate pairs are pruned only by filters with no false negatives. Identical sets are deduplicated
into one node. Prefix filtering requires two similar sets to share the posting list of a shingle
that is among the rarest in both. A large group of near-duplicates shares such lists, so its members
are first compared with one leader per list. Only pairs still in different components then remain,
so no group is ever expanded into all its pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import count_at_most, unique_column_name
from starloom.llm.shingles import BLOCK_BYTES, SIGNATURE_WORDS, build_ranked_sets
from starloom.operators.components import connected_components
from starloom.operators.skew import lookup_join
from starloom.session import run_concurrently
from starloom.sources.scratch import Scratch, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
FRAGMENTS = 8

# Leader rounds stop once at most this many unresolved pairs remain per posting list entry.
_PAIRS_PER_ENTRY = 32
# The final pass splits each posting list into slices of about this many members.
_SLICE_MEMBERS = 512


def similarity_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    n_fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document with ``n_shingles``, ``component_id`` and ``component_size``.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set holds the distinct
    shingles of ``words`` words in its full ``text``; a shorter text is a single shingle. Two
    documents share an edge if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component.

    A null, empty or blank text has no shingles and matches nothing. Ids are only labels: each row
    is a document even if its id is null or duplicated, and ``component_id`` is null only if all
    ids in the component are. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(docs, words, percent, n_fragments, block_bytes)
    return clusters.selectExpr(
        "document.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, preserving all columns.

    Exactly one row per cluster is kept, even if that id or the whole row is duplicated. Rows
    without words match nothing, so they are all kept.
    """
    key = unique_column_name(docs, "document")
    clustered = _cluster_documents(docs, words, percent, FRAGMENTS, BLOCK_BYTES).filter(
        "component_size > 1"
    )
    key_stats = clustered.groupBy(F.col("document").alias(key)).agg(
        F.expr("any(document = keeper)").alias("keeps"), F.count("*").alias("repeats")
    )
    duplicate_keys = materialize(key_stats.filter("NOT keeps OR repeats > 1"))
    keyed = docs.withColumn(
        key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    deduped = lookup_join(keyed, duplicate_keys, key, "left_anti")
    keys_to_restore = duplicate_keys.filter("keeps")
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            lookup_join(keyed, keys_to_restore, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    n_fragments: int = FRAGMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The second DataFrame maps each document to its ``representative_id``, the smallest id among
    documents with an identical set. The first has one row per similar pair of representatives:
    ``doc_id``, the larger ``other_id``, their ``overlap`` and their ``jaccard`` similarity.
    Shingling, the threshold and edge cases are handled as in ``similarity_classes``.

    A group of mutually similar near-duplicates has quadratically many pairs. If only cluster
    membership is needed, ``similarity_classes`` finds it at linear cost.
    """
    with Scratch() as scratch:
        sets, distinct_sets = _build_sets_and_nodes(
            docs, words, percent, n_fragments, BLOCK_BYTES, scratch
        )
        representatives = distinct_sets.selectExpr(
            "set_id", "node", "least.document.doc_id AS name"
        )
        nodes = lookup_join(sets, distinct_sets, "node", "left_semi")
        entries = _prefix_entries(nodes, percent).withColumn("component", F.col("node"))
        members, _, _ = _find_unresolved_entries(entries, scratch)
        with_signatures = lookup_join(
            members, scratch.keep(nodes.select("node", "signature")), "node"
        )
        candidates = scratch.keep(_remaining_pairs(with_signatures, percent))
        overlaps = _with_overlap(candidates, nodes, _choose_pivots(nodes, n_fragments))
        edges_with_ids = edges = scratch.keep(
            overlaps.filter(_meets_threshold("overlap", percent))
        )
        for side in ("a", "b"):
            side_ids = representatives.selectExpr(
                f"node AS {side}", f"name AS name_{side}"
            )
            edges_with_ids = lookup_join(edges_with_ids, side_ids, side, like=edges)
        pairs = edges_with_ids.withColumn(
            "ids", F.array_sort(F.array("name_a", "name_b"))
        ).selectExpr(
            "ids[0] AS doc_id",
            "ids[1] AS other_id",
            "overlap",
            "overlap / (sizes - overlap) AS jaccard",
        )
        membership = lookup_join(
            sets, representatives.drop("node"), "set_id", "left"
        ).selectExpr("doc_id", "coalesce(name, doc_id) AS representative_id")
        return materialize(pairs), materialize(membership)


def _build_sets_and_nodes(
    docs: DataFrame,
    words: int,
    percent: int,
    n_fragments: int,
    block_bytes: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ranked shingle set, and one ``node`` per distinct matchable set."""
    if words < 1 or n_fragments < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Words and fragments must be positive, and percent from 1 to 100"
        )
    sets = build_ranked_sets(docs, words, percent, block_bytes, scratch)
    sets = scratch.keep(sets.withColumn("node", F.monotonically_increasing_id()))
    sets = sets.withColumn("document", F.struct("doc_id", "text_hash"))
    grouped_sets = sets.filter("set_id IS NOT NULL").groupBy("set_id")
    distinct_sets = grouped_sets.agg(
        F.min("node").alias("node"),
        F.expr("min(struct(doc_id IS NULL AS unnamed, document))").alias("least"),
        F.count("*").alias("copies"),
    )
    return sets, scratch.keep(distinct_sets)


def _cluster_documents(
    docs: DataFrame, words: int, percent: int, n_fragments: int, block_bytes: int
) -> DataFrame:
    """Return each ``document`` (id and text hash) with its cluster's representative, ``keeper``."""
    with Scratch() as scratch:
        sets, distinct_sets = _build_sets_and_nodes(
            docs, words, percent, n_fragments, block_bytes, scratch
        )
        matchable = sets.filter("set_id IS NOT NULL")
        nodes = lookup_join(matchable, distinct_sets, "node", "left_semi")
        labelled = scratch.keep(
            _with_component(
                distinct_sets,
                _find_similar_components(nodes, percent, n_fragments, scratch),
            )
        )
        representatives = labelled.groupBy("component").agg(
            F.min("least")["document"].alias("keeper"),
            F.sum("copies").alias("component_size"),
        )
        set_clusters = scratch.keep(lookup_join(labelled, representatives, "component"))
        clustered = lookup_join(
            matchable.select("set_id", "document", "n_shingles"), set_clusters, "set_id"
        )
        singletons = sets.filter("set_id IS NULL").selectExpr(
            "document", "n_shingles", "document AS keeper", "1L AS component_size"
        )
        return materialize(singletons.union(clustered.select(singletons.columns)))


def _find_similar_components(
    nodes: DataFrame, percent: int, n_fragments: int, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is similar to another."""
    entries = _prefix_entries(nodes, percent).withColumn("component", F.col("node"))
    pivots, signatures, (members, _, n_unresolved_pairs) = run_concurrently(
        nodes.sparkSession,
        lambda: _choose_pivots(nodes, n_fragments),
        lambda: scratch.keep(nodes.select("node", "signature")),
        lambda: _find_unresolved_entries(entries, scratch),
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlaps = _with_overlap(scratch.keep(pairs), nodes, pivots)
        return scratch.keep(
            overlaps.filter(_meets_threshold("overlap", percent)).select("a", "b")
        )

    edges = nodes.selectExpr("node AS a", "node AS b").limit(0)
    while True:
        edges = edges.union(verify_pairs(_leader_pairs(members, signatures, percent)))
        components = connected_components(edges)
        non_leaders = members.filter("node != leader.node").drop("component")
        non_leaders = _with_component(non_leaders, components).select(entries.columns)
        n_prev_pairs = n_unresolved_pairs
        members, n_entries, n_unresolved_pairs = _find_unresolved_entries(
            non_leaders, scratch
        )
        if not n_unresolved_pairs:
            return components
        if (
            n_unresolved_pairs <= _PAIRS_PER_ENTRY * n_entries
            or n_unresolved_pairs > n_prev_pairs / 2
        ):
            break
    pairs = _remaining_pairs(lookup_join(members, signatures, "node"), percent)
    return connected_components(edges.union(verify_pairs(pairs)))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(df, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _meets_threshold(overlap_sql: str, percent: int) -> Column:
    """Check whether ``overlap_sql`` meets the Jaccard threshold for sets of total size ``sizes``."""
    return F.expr(f"{100 + percent} * ({overlap_sql}) >= {percent} * sizes")


def _prefix_entries(nodes: DataFrame, percent: int) -> DataFrame:
    """Return a row per prefix shingle: one that could be the first shared with a similar set.

    ``rest`` counts the set's shingles from that position on, and must be at least ``percent``
    percent of the set.
    """
    n_shared = F.size("ranks")
    min_overlap = F.expr(f"({percent} * n_shingles + 99) div 100")
    prefix = F.posexplode(F.slice("ranks", 1, (n_shared - min_overlap + 1).cast("int")))
    return nodes.select(
        "node", "n_shingles", n_shared.alias("shared"), prefix.alias("place", "shingle")
    ).selectExpr(
        "shingle", "node", "n_shingles", "cast(shared - place AS long) AS rest"
    )


def _find_unresolved_entries(
    entries: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int, float]:
    """Return entries of multi-component posting lists, their count and the unresolved pair estimate.

    Each entry gets its list's length, ``largest`` component and ``leader``. The leader is the member
    of the smallest component with the fewest rarer shingles, which among near-duplicates is the
    least edited one.
    """
    leader_sort_key = F.struct(
        F.expr("n_shingles - rest AS rarer"), "node", "n_shingles", "rest"
    )
    component_stats = entries.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.min(leader_sort_key).alias("best")
    )
    by_size = F.struct("members", "best")
    list_stats = component_stats.groupBy("shingle").agg(
        F.sum("members").alias("listed"),
        F.max("members").alias("settled"),
        F.max_by("component", by_size).alias("largest"),
        F.min(by_size)["best"].alias("leader"),
    )
    list_stats = scratch.keep(list_stats.filter("listed > settled"))
    n_entries, n_pairs = list_stats.selectExpr(
        "sum(listed)", "sum(1D * listed * (listed - settled))"
    ).first()
    members = lookup_join(entries, list_stats, "shingle")
    return (
        scratch.keep(members) if n_entries else members.limit(0),
        n_entries or 0,
        n_pairs or 0,
    )


def _passes_signature_filter(left_col: str, right_col: str, percent: int) -> Column:
    """Check an upper bound on overlap: each differing signature bit implies an unshared shingle."""
    bit_counts = [
        f"bit_count({left_col}[{n}] ^ {right_col}[{n}])" for n in range(SIGNATURE_WORDS)
    ]
    return _meets_threshold(f"(sizes - ({' + '.join(bit_counts)})) div 2", percent)


def _leader_pairs(members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pair each member with its posting list's leader, applying positional and signature filters."""
    candidates = members.filter("node != leader.node").selectExpr(
        "node AS a",
        "leader.node AS b",
        "n_shingles + leader.n_shingles AS sizes",
        "least(rest, leader.rest) AS at_most",
    )
    pairs = (
        candidates.filter(_meets_threshold("at_most", percent))
        .drop("at_most")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, signatures.toDF(side, f"of_{side}"), side, like=candidates
        )
    return pairs.filter(_passes_signature_filter("of_a", "of_b", percent)).select(
        "a", "b", "sizes"
    )


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return each posting list's cross-component pairs that pass positional and signature filters."""
    n_slices = F.ceil(F.col("listed") / _SLICE_MEMBERS)
    member = F.struct("node", "component", "n_shingles", "rest", "signature")
    is_outside_largest = F.col("component") != F.col("largest")
    replicated = members.filter(is_outside_largest).select(
        "shingle",
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
        member.alias("x"),
    )
    salted = members.select(
        "shingle",
        F.pmod(F.xxhash64("node"), n_slices).alias("slice"),
        member.alias("y"),
        is_outside_largest.alias("both_outside"),
    )
    return (
        salted.join(replicated, ["shingle", "slice"])
        .filter("x.component != y.component AND (x.node < y.node OR NOT both_outside)")
        .withColumn("sizes", F.expr("x.n_shingles + y.n_shingles"))
        .filter(_meets_threshold("least(x.rest, y.rest)", percent))
        .filter(_passes_signature_filter("x.signature", "y.signature", percent))
        .selectExpr(
            "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b", "sizes"
        )
        .distinct()
    )


def _choose_pivots(nodes: DataFrame, n_fragments: int) -> list[int]:
    """Return the last rank of each fragment, chosen to balance shingle counts across fragments."""
    sampled_rank = F.get("ranks", F.pmod(F.hash("node"), F.size("ranks")))
    probabilities = [(i + 1) / n_fragments for i in range(n_fragments)]
    quantiles = (
        nodes.agg(F.percentile_approx(sampled_rank, probabilities, 100)).first()[0]
        or []
    )
    return [*quantiles[:-1], (1 << 63) - 1]


def _with_overlap(pairs: DataFrame, nodes: DataFrame, pivots: list[int]) -> DataFrame:
    """Add the exact ``overlap`` to materialized pairs by summing their per-fragment overlaps."""
    bounds = F.transform(
        F.lit([-1, *pivots]), lambda pivot: count_at_most(F.col("ranks"), pivot)
    )
    rank_slices = F.expr(
        f"transform(sequence(0, {len(pivots) - 1}),"
        " f -> slice(ranks, bounds[f] + 1, bounds[f + 1] - bounds[f]))"
    )

    def explode_segments(side: str) -> DataFrame:
        sets = nodes.select(F.col("node").alias(side), "ranks")
        candidate_sets = lookup_join(sets, pairs, side, "left_semi").withColumn(
            "bounds", bounds
        )
        segments = candidate_sets.select(
            side, F.posexplode_outer(rank_slices).alias("fragment", f"in_{side}")
        )
        return segments.filter(F.size(f"in_{side}") > 0)

    # Both joins read directly from shuffles, so AQE can split partitions skewed by a hot leader.
    joined = pairs.join(explode_segments("a"), "a").join(
        explode_segments("b"), ["b", "fragment"]
    )
    partial_overlap = F.size(F.array_intersect("in_a", "in_b"))
    return joined.groupBy("a", "b", "sizes").agg(
        F.sum(partial_overlap).alias("overlap")
    )
