"""Data quality audits for the raw, clean and quarantine layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    day,
    desc,
    instr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    month,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from sondera.functions.columns import or_empty, or_zero, total
from sondera.functions.dates import parse_day_first
from sondera.functions.numbers import parse_decimal_comma, parse_number
from sondera.functions.scores import (
    HISTOGRAM,
    NO_ANSWER_PHRASES,
    SCORES,
    histogram,
    is_on_scale,
)
from sondera.functions.text import fold, is_blank, trim
from sondera.operators.conform import union_by_name
from sondera.operators.layout import compute_once, ensure_parallelism
from sondera.operators.profile import profile_columns, get_sample_rows
from sondera.operators.ranking import top_n_per_group
from sondera.operators.skew import with_group_aggregates
from sondera.runtime import materialize
from sondera.schema import (
    BATCH_ID,
    DIMENSIONS,
    KEY,
    QUARANTINE_REASON,
    ROW_ORDINAL,
    SURVEY_COLUMNS,
    get_file_key_columns,
    get_version_columns,
)
from sondera.surveys.cleaning import validate_latest_responses, cast_for_export


def profile_batches(raw_df: DataFrame) -> DataFrame:
    """Profile each typed column per batch: data type, null and distinct counts, and first values."""
    typed_df = cast_for_export(ensure_parallelism(raw_df))
    sample_df = cast_for_export(
        get_sample_rows(raw_df, BATCH_ID, get_version_columns(raw_df.columns))
    )
    return profile_columns(typed_df, sample_df, BATCH_ID, SURVEY_COLUMNS).select(
        BATCH_ID,
        "columna",
        "dtype",
        "n_nulos",
        "pct_nulos",
        "n_distintos",
        "muestra_valores",
    )


def count_spelling_variants(raw_df: DataFrame) -> DataFrame:
    """Count the raw spellings of each normalized dimension value and find the most frequent one.

    Rows are pre-aggregated by raw spelling, so each spelling is normalized only once.
    """
    spellings_df = raw_df.unpivot([], list(DIMENSIONS), "dimension", "spelling")
    counts_df = (
        spellings_df.filter(~is_blank("spelling"))
        .groupBy("dimension", "spelling")
        .count()
    )
    top_spelling = min_by("spelling", struct(-col("count"), "spelling"))
    return counts_df.groupBy("dimension", fold("spelling").alias("folded")).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_spellings"),
        top_spelling.alias("top_spelling"),
        F.max("count").alias("n_top"),
    )


def classify_score_values(raw_df: DataFrame) -> DataFrame:
    """Classify raw scores, separating true no-answers from unparseable values that cleaning treats as such."""
    value_counts_df = (
        raw_df.groupBy("satisfaccion", BATCH_ID)
        .count()
        .groupBy(or_empty(fold("satisfaccion")).alias("score_text"))
        .agg(
            F.sum("count").alias("n_rows"), count_distinct(BATCH_ID).alias("n_batches")
        )
    )
    score_text = col("score_text")
    strict_score = parse_number(score_text)
    lenient_score = parse_decimal_comma(score_text)
    kind = (
        when(score_text == "", "blank")
        .when(score_text.isin(*NO_ANSWER_PHRASES), "no_answer")
        .when(is_on_scale(strict_score), "valid")
        .when(strict_score.isNotNull(), "out_of_range")
        .when(lenient_score.isNotNull(), "repairable")
        .otherwise("junk")
    )
    return value_counts_df.select(
        score_text,
        kind.alias("kind"),
        lenient_score.alias("number"),
        "n_rows",
        "n_batches",
    )


def profile_date_formats(raw_df: DataFrame) -> DataFrame:
    """Profile the date formats in each batch and count dates with an ambiguous day/month order."""
    dates_df = compute_once(
        raw_df, text=trim("fecha"), day=parse_day_first("fecha").cast("date")
    )
    date_text = col("text")
    parsed_date = col("day")
    date_format = (
        when(or_empty(date_text) == "", "missing")
        .when(parsed_date.isNull(), "invalid")
        .when(date_text.contains("/"), "slash")
        .when(date_text.contains("."), "dot")
        .when(instr(date_text, "-") == 5, "iso")
        .otherwise("dash")
    )
    is_ambiguous = (day(parsed_date) <= 12) & (day(parsed_date) != month(parsed_date))
    return dates_df.groupBy(BATCH_ID, date_format.alias("spelling")).agg(
        F.count("*").alias("n_rows"),
        count_if(parsed_date.isNotNull() & date_text.contains(":")).alias(
            "n_with_time"
        ),
        count_if(is_ambiguous).alias("n_ambiguous"),
        F.min(parsed_date).alias("first_day"),
        F.max(parsed_date).alias("last_day"),
    )


def row_block() -> Column:
    """Return the index of a raw row's 64-row block within its source file."""
    return shiftright(ROW_ORDINAL, 6)


def row_bitmap(condition: Column) -> Column:
    """Aggregate one :func:`row_block` into a bitmap of the rows that meet ``condition``.

    Duplicate rows set the same bit, so the bit count is an exact distinct count, and only one
    64-bit word is shuffled for up to 64 rows.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(ROW_ORDINAL, lit(64)).cast("int")
    )
    return bit_or(when(condition, bit_mask).otherwise(0))


def batch_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Reconcile each batch's raw row count with its duplicate, superseded, clean and quarantined rows."""
    raw_counts_df = raw_df.groupBy(
        BATCH_ID, *get_file_key_columns(raw_df.columns), row_block().alias("block")
    ).agg(
        F.count("*").alias("n_raw"),
        bit_count(row_bitmap(lit(True))).alias("n_distinct"),
        bit_count(row_bitmap(is_blank(KEY))).alias("n_keyless"),
    )
    layer_flags_df = validate_latest_responses(raw_df).select(
        BATCH_ID,
        isnull(QUARANTINE_REASON).cast("int").alias("n_clean"),
        isnotnull(QUARANTINE_REASON).cast("int").alias("n_quarantine"),
        is_blank(KEY).cast("int").alias("n_keyless_kept"),
    )

    def sum_counts(name: str) -> Column:
        return or_zero(F.sum(f"n_{name}"))

    return (
        union_by_name([raw_counts_df, layer_flags_df])
        .groupBy(BATCH_ID)
        .agg(
            sum_counts("raw").alias("n_raw"),
            (sum_counts("raw") - sum_counts("distinct")).alias("n_repeated"),
            (
                sum_counts("distinct") - sum_counts("clean") - sum_counts("quarantine")
            ).alias("n_superseded"),
            (sum_counts("keyless") - sum_counts("keyless_kept")).alias(
                "n_keyless_lost"
            ),
            sum_counts("clean").alias("n_clean"),
            sum_counts("quarantine").alias("n_quarantine"),
        )
    )


def shop_quarantine_reasons(validated_df: DataFrame) -> DataFrame:
    """Rank each shop's quarantine reasons by descending frequency."""
    shop_window = Window.partitionBy("tienda")
    return (
        validated_df.groupBy(
            or_empty(fold("tienda")).alias("tienda"),
            col(QUARANTINE_REASON).alias("causa"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("n_kept", F.sum("n").over(shop_window))
        .filter(isnotnull("causa"))
        .withColumn("share", col("n") / col("n_kept"))
        .withColumn(
            "position", row_number().over(shop_window.orderBy(desc("n"), "causa"))
        )
    )


def repeated_submissions(clean_df: DataFrame) -> DataFrame:
    """Find responses that have a comment and are duplicates except for their key.

    Responses are matched on a SHA-256 digest of their content, which keeps the comment text out of
    downstream shuffles.
    """
    content = struct(
        col("fecha").cast("string"), *DIMENSIONS, "satisfaccion", "comentario"
    )
    digest = unhex(sha2(to_json(content), 256)).alias("digest")
    digests_df = materialize(
        clean_df.filter(col("comentario") != "").select(KEY, digest)
    )
    agg_exprs = {"first_id": F.min(KEY), "group_size": F.count("*")}
    return (
        with_group_aggregates(digests_df, ["digest"], agg_exprs)
        .filter(col("group_size") > 1)
        .select(KEY, *agg_exprs, (col(KEY) != col("first_id")).alias("is_extra"))
    )


def compute_score_drift(clean_df: DataFrame) -> DataFrame:
    """Compute the total variation distance between each batch's scores and those of all other batches.

    An export that uses the wrong scale shows a large distance and a shifted mean.
    """

    def histogram_mean(counts: list[Column]) -> Column:
        score_counts = counts[: len(SCORES)]
        return try_divide(
            total(count * score for count, score in zip(score_counts, SCORES)),
            total(score_counts),
        )

    histograms_df = materialize(
        clean_df.groupBy(BATCH_ID).agg(*histogram("satisfaccion"))
    )
    global_counts = histograms_df.agg(
        *(or_zero(F.sum(name)) for name in HISTOGRAM)
    ).first()
    batch_counts = [col(name) for name in HISTOGRAM]
    other_counts = [
        lit(global_count) - count
        for global_count, count in zip(global_counts, batch_counts)
    ]
    n_batch = col("n")
    n_others = lit(sum(global_counts)) - col("n")
    abs_diffs = (
        F.abs(count / n_batch - try_divide(other, n_others))
        for count, other in zip(batch_counts, other_counts)
    )
    return histograms_df.withColumn("n", total(batch_counts)).select(
        BATCH_ID,
        n_batch,
        when(n_others > 0, least(total(abs_diffs) / 2, lit(1.0))).alias("distance"),
        histogram_mean(batch_counts).alias("mean_score"),
        histogram_mean(other_counts).alias("others_mean_score"),
    )


def sample_for_review(
    quarantine_df: DataFrame, rows_per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample quarantined rows for manual review, stratified by batch and quarantine reason.

    Rows are ranked by a hash of the seed and their lineage columns, so the sample is reproducible
    and independent of row order and partitioning.
    """
    strata_cols = [BATCH_ID, QUARANTINE_REASON]
    version_cols = get_version_columns(quarantine_df.columns)
    candidates_df = materialize(quarantine_df.select(*strata_cols, *version_cols))
    strata_sizes_df = candidates_df.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sort_keys = [xxhash64(lit(seed), *version_cols), *version_cols]
    sample_df = top_n_per_group(
        candidates_df, strata_cols, sort_keys, rows_per_stratum, "draw"
    )
    return sample_df.join(strata_sizes_df, strata_cols).select(
        *strata_cols, "draw", "stratum_size", *version_cols
    )
