"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact verification.

Documents with the same shingle set become one node, and nodes that match in a band share a bucket.
Pairs within a bucket are compared by sketch inside tasks, in tiles of bounded size, so the full set
of pairs is never materialized:

1. A *linking* round pairs each node only with its few nearest neighbours in its buckets, which
   connects a group of any size with a linear number of pairs.
2. The *closing* round compares the nodes still outside their bucket's largest component (*outsiders*)
   with the whole bucket, so every edge that could merge two components is tested.

Every candidate pair is verified on the full shingle sets, so there are no false positives. A similar
pair is missed with probability at most twice ``odd_sketch.FALSE_NEGATIVE_RATE``.

Null texts and texts without words have no shingles and never match; long texts are shingled in full.
Rows with a null ``doc_id`` never match either and are kept. Rows that share a ``doc_id`` are treated
as copies of one document. Empty input produces an empty result.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sondera.llm import blocks
from sondera.llm.corpus import readable
from sondera.llm.id_filter import split_by_ids
from sondera.llm.odd_sketch import SIGNATURE_SCHEMA, JaccardSimilarity, unpack_sketches
from sondera.operators.components import find_component_roots
from sondera.operators.ranking import top_n_per_group
from sondera.operators.skew import salted_join, with_group_aggregates
from sondera.runtime import materialize_table, temporary_tables

# Approximate number of nodes on each side of a comparison tile.
TILE_SIDE = 256
NEAREST_PARTNERS = 3

_PAIRS_AT_ONCE = 100_000
_PROPOSALS = "source bigint, target bigint, distance bigint"


def _compare_tiles(
    batches: Iterable[pa.RecordBatch],
    similarity: JaccardSimilarity,
    max_distance: int,
    closing: bool,
) -> Iterator[pa.RecordBatch]:
    """Pair each probe with the nearest matching target in its tile, or all matches if ``closing``."""
    for batch in batches:
        tiles = batch["members"]
        *fields, sketches = tiles.flatten().flatten()
        node, component, is_outsider, is_probe, is_target = (
            f.to_numpy(False) for f in fields
        )
        sketches = unpack_sketches(sketches)
        tile = blocks.parent_indices(tiles.value_lengths().to_numpy())
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(is_target)
        first_target = np.searchsorted(tile[targets], tile[probes])
        n_targets = np.searchsorted(tile[targets], tile[probes], "right") - first_target
        for chunk in blocks.slice_by_budget(n_targets, _PAIRS_AT_ONCE):
            a = probes[chunk].repeat(n_targets[chunk])
            b = targets[blocks.concat_ranges(first_target[chunk], n_targets[chunk])]
            # A pair of outsiders appears twice, so keep only the one whose probe has the larger id.
            is_eligible = (component[a] != component[b]) & (
                (node[b] < node[a]) | ~is_outsider[b]
            )
            a, b = a[is_eligible], b[is_eligible]
            is_candidate, distance = similarity.screen(
                sketches[a], sketches[b], max_distance
            )
            selected = np.flatnonzero(is_candidate)
            if not closing:
                selected = selected[np.lexsort((distance[selected], a[selected]))]
                selected = selected[np.diff(a[selected], prepend=-1) > 0]
            endpoints = {"source": node[a[selected]], "target": node[b[selected]]}
            yield pa.record_batch(endpoints | {"distance": distance[selected]})


def _assign_tiles(members: DataFrame, turn: int, closing: bool) -> DataFrame:
    """Hash-partition each bucket into columns of targets and, if ``closing``, rows of outsider probes."""

    def hash_partition(size_col: str) -> tuple[Column, Column]:
        n_partitions = ceil(col(size_col) / TILE_SIDE)
        return pmod(xxhash64("node", "bucket", lit(turn)), n_partitions), n_partitions

    (row, n_rows), (column, n_columns) = hash_partition("n_outsiders"), hash_partition(
        "size"
    )
    tile = column
    is_probe = col("is_outsider")
    is_target = lit(True)
    if closing:
        column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
        row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
        tile = explode(
            when(is_probe, array_union(column_tiles, row_tiles)).otherwise(column_tiles)
        )
        is_probe &= floor(col("tile") / n_columns) == row
        is_target = col("tile") % n_columns == column
    roles = (is_probe.alias("is_probe"), is_target.alias("is_target"))
    member = struct("node", "component", "is_outsider", *roles, "sketch")
    tiled = members.withColumn("tile", tile).select(
        "bucket", "tile", member.alias("member")
    )
    # Map-side aggregation does not shrink lists, so collect them only after the shuffle.
    grouped = tiled.repartition("bucket", "tile").groupBy("bucket", "tile")
    return grouped.agg(collect_list("member").alias("members")).select("members")


def _generate_candidate_pairs(
    members: DataFrame, similarity: JaccardSimilarity, turn: int, closing: bool
) -> DataFrame:
    """Return candidate pairs to verify, with the larger id as ``source`` and the smaller as ``target``."""
    options = {"similarity": similarity, "max_distance": similarity.max_distance()}
    compare = partial(_compare_tiles, closing=closing, **options)
    pairs = _assign_tiles(members, turn, closing).mapInArrow(compare, _PROPOSALS)
    if not closing:
        # A pair can appear in several bands; dense_rank counts it only once.
        distance_rank = dense_rank().over(
            Window.partitionBy("source").orderBy("distance", "target")
        )
        pairs = pairs.withColumn("rank", distance_rank).filter(
            col("rank") <= NEAREST_PARTNERS
        )
    endpoints = (greatest("source", "target"), least("source", "target"))
    return (
        pairs.select("source", "target")
        .distinct()
        .select(*endpoints)
        .toDF("source", "target")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Check each pair's exact similarity and return the result as ``is_link``."""
    joined = pairs
    for join_key, other_key in (("target", "source"), ("source", "target")):
        lookup = texts.toDF(join_key, f"{join_key}_text")
        joined = salted_join(joined, lookup, [join_key], [other_key], skewed_like=pairs)
    text_cols = (col("source_text"), col("target_text"))
    is_link = blocks.map_blocks(
        similarity.confirm, "boolean", *text_cols, block=blocks.BLOCK_BYTES // 2
    )
    return joined.select("source", "target", is_link.alias("is_link"))


def _with_components(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return rows.withColumn("component", col("node"))
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and the node count outside it.

    ``n_followers`` counts the outsiders that would be merged transitively by another outsider's edge.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
        (F.sum("count") - F.max("count") - F.count("*") + 1).alias("n_followers"),
    )
    return buckets.filter(col("n_outsiders") > 0)


def _build_components(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame | None:
    """Return the ``component`` label of each linked ``node``, or ``None`` if there are no edges."""
    checked_pairs = []
    components = None
    closing = False
    n_excess = inf
    unresolved = _with_components(members, None).withColumns(
        {"n_outsiders": col("size"), "is_outsider": lit(True)}
    )
    for turn in count():
        pairs = _generate_candidate_pairs(
            unresolved.join(sketches, "node"), similarity, turn, closing
        )
        if checked_pairs:
            pairs = pairs.join(
                reduce(DataFrame.union, checked_pairs),
                ["source", "target"],
                "left_anti",
            )
        pairs = materialize_table(pairs)
        if not pairs.isEmpty():
            checked_pairs.append(
                materialize_table(_verify_pairs(pairs, texts, similarity))
            )
            if not checked_pairs[-1].filter("is_link").isEmpty():
                edges = reduce(DataFrame.union, checked_pairs).filter("is_link")
                components = find_component_roots(edges).withColumnRenamed(
                    "leader", "component"
                )
        if closing:
            return components

        labelled = _with_components(members, components)
        buckets = materialize_table(_unresolved_buckets(labelled))
        excess_expr = F.sum(greatest(col("n_followers") - TILE_SIDE, lit(0)))
        prev_n_excess = n_excess
        n_excess = buckets.agg(excess_expr).first()[0]
        if n_excess is None:
            return components
        # Keep linking while each round at least halves the avoidable work in the closing round.
        closing = not 0 < n_excess <= prev_n_excess / 2
        unresolved = salted_join(
            labelled, buckets, ["bucket"], ["node"], skewed_like=members
        )
        unresolved = unresolved.withColumn(
            "is_outsider", col("component") != col("largest")
        )


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    """Relabel each component with its smallest node id."""
    min_nodes = materialize_table(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    joined = salted_join(components, min_nodes, ["component"], ["node"])
    return joined.select("node", col("least").alias("component"))


def _cluster_shingle_sets(
    docs: DataFrame, signatures: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``component`` of each ``set_digest``, using its first document as the graph node."""
    representatives = top_n_per_group(signatures, ["set_digest"], ["node"], 1)
    banded = representatives.select("node", explode("bands").alias("bucket"))
    with_sizes = with_group_aggregates(banded, ["bucket"], {"size": F.count("*")})
    members = materialize_table(with_sizes.filter(col("size") > 1))
    candidates, _ = split_by_ids(docs, members.select(col("node").alias("doc_id")))
    texts = candidates.select(col("doc_id").alias("node"), readable().alias("text"))
    texts = materialize_table(
        texts.join(members.select("node").distinct(), "node", "left_semi")
    )
    components = _build_components(
        members, signatures.select("node", "sketch"), texts, similarity
    )
    if components is not None:
        components = _relabel_by_min_node(components)
    return _with_components(
        representatives.select("set_digest", "node"), components
    ).drop("node")


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the
    one kept. Repeated rows all get the same result. Other columns are ignored.
    """
    signature = blocks.map_blocks(similarity.signatures, SIGNATURE_SCHEMA, readable())
    signatures = docs.select("doc_id", signature.alias("signature")).select(
        "doc_id", "signature.*"
    )
    signatures = materialize_table(signatures)
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    eligible = signatures.filter(is_eligible).withColumn(
        "node", col("doc_id").cast("bigint")
    )
    with temporary_tables() as keep:
        clusters = keep(
            materialize_table(_cluster_shingle_sets(docs, eligible, similarity))
        )
    clustered = salted_join(eligible, clusters, ["set_digest"], ["doc_id"])
    ineligible = signatures.filter(~is_eligible).select(
        "doc_id", "n_shingles", "doc_id"
    )
    result = clustered.selectExpr("doc_id", "n_shingles", "component AS component_id")
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return result.union(ineligible).withColumn("kept", is_kept)


def remove_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the first document of each component, with all columns. Repeated rows are deduplicated."""
    by_id = find_near_duplicates(docs, similarity).groupBy("doc_id")
    doc_status = by_id.agg(F.min("kept").alias("kept"), F.count("*").alias("n_rows"))
    affected = materialize_table(doc_status.filter("NOT kept OR n_rows > 1"))
    candidates, unaffected = split_by_ids(docs, affected)
    retained_docs = candidates.join(
        affected.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected.unionByName(retained_docs.dropDuplicates(["doc_id"]))
