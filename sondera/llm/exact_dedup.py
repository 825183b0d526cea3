"""Exact deduplication with separate handling of heavy hitters, using only DataFrame operations.

Misra-Gries sketches, built map-side and tree-merged, identify candidate frequent digests. These are
counted exactly and the ids to keep are broadcast, so their duplicates are resolved without a
shuffle. Only the remaining rows, which contain no large groups, are shuffled by digest.

Texts are compared by SHA-256; null is treated as empty and texts are never truncated. Each duplicate
group keeps its largest ``doc_id``, with null ids ranked lowest. Empty input produces an empty
result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnull,
    lit,
    sha2,
    spark_partition_id,
    xxhash64,
)

from sondera.functions.columns import or_empty
from sondera.llm.corpus import unique_column_name
from sondera.operators.ranking import top_n_per_group
from sondera.runtime import materialize_table

# Counters per sketch. Also caps the broadcast at this many rows, each under 100 bytes.
COUNTERS = 16_384
# Sketches merged per task. The three-level merge tree stays balanced for up to 262,144 map tasks.
FAN_IN = 64


def _text_digest() -> Column:
    return sha2(or_empty("text"), 256)


def _short_digest() -> Column:
    """Return the 64-bit hash counted by the sketch. Exact verification resolves any collisions."""
    return xxhash64("text_sha256")


def _duplicate_groups(digests: DataFrame, min_copies: int) -> DataFrame:
    """Compute the exact ``keep_id`` and ``group_size`` of digests with at least ``min_copies`` rows."""
    agg_exprs = (F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    groups = digests.groupBy("text_sha256").agg(*agg_exprs)
    return materialize_table(groups.filter(col("group_size") >= min_copies))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return up to ``counters`` candidate frequent ``text_sha256`` values, as 64-bit hashes.

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch: when it runs out of counters, all are
    decremented and those that reach zero are evicted. Every digest that accounts for more than
    ``7 / counters`` of the rows is guaranteed to be included.
    """
    parent = floor(col("branch") / FAN_IN).alias("branch")
    merged = expr(f"approx_top_k_combine(summary, {counters}) AS summary")
    items = digests.select(
        spark_partition_id().alias("branch"), _short_digest().alias("item")
    )
    leaves = items.groupBy(parent).agg(
        expr(f"approx_top_k_accumulate(item, {counters}) summary")
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail on it.
    root = leaves.groupBy(parent).agg(merged).groupBy(lit("root")).agg(merged)
    return root.selectExpr(
        f"explode(approx_top_k_estimate(summary, {counters}).item) AS candidate"
    )


def _heavy_hitter_groups(
    digests: DataFrame, min_copies: int, counters: int
) -> DataFrame:
    candidates = broadcast(frequent_digests(digests, counters))
    is_candidate = _short_digest() == col("candidate")
    return _duplicate_groups(
        digests.join(candidates, is_candidate, "left_semi"), min_copies
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize_table(docs.select("doc_id", _text_digest().alias("text_sha256")))


def find_exact_duplicates(
    docs: DataFrame, min_copies: int = 16, counters: int = COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are read once and never shuffled. The parameters affect only the join strategy used for a
    group, not the result. Repeated rows are each counted and all get the same result. Other columns
    are ignored.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(_heavy_hitter_groups(digests, min_copies, counters))
    tail = digests.join(heavy_hitters, "text_sha256", "left_anti")
    joined = tail.join(_duplicate_groups(tail, 2), "text_sha256", "left")
    tail_result = joined.withColumn("keep_id", coalesce("keep_id", "doc_id")).fillna(
        {"group_size": 1}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    result = tail_result.unionByName(digests.join(heavy_hitters, "text_sha256"))
    return result.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, min_copies: int = 16, counters: int = COUNTERS
) -> DataFrame:
    """Keep one row per distinct text, with all columns. Identical rows are also deduplicated.

    Duplicates of heavy hitters are filtered out during the scan, before any text is shuffled.
    """
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    heavy_hitters = _heavy_hitter_groups(
        _materialize_digests(docs), min_copies, counters
    )
    heavy_hitters = broadcast(
        heavy_hitters.select("text_sha256", "keep_id").toDF(digest_col, keep_id_col)
    )
    joined = docs.withColumn(digest_col, _text_digest()).join(
        heavy_hitters, digest_col, "left"
    )
    candidates = joined.filter(
        isnull(keep_id_col) | (col(keep_id_col) == col("doc_id"))
    )
    deduplicated = top_n_per_group(
        candidates, [digest_col], [desc("doc_id")], 1, rank_col
    )
    return deduplicated.drop(digest_col, keep_id_col, rank_col)
