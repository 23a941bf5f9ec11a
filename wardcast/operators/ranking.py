"""Ranking metrics for binary classifiers: ROC and precision-recall curves and their AUCs.

Inputs must have a non-null ``score``, a ``label`` of 0 or 1, and the grouping columns ``keys``.
Scores are never binned unless the function name says so.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.operators.joins import salted_join, splittable_join
from wardcast.operators.ordered import group_sum, running_sum, with_window_measures
from wardcast.sources.scratch import materialize

_BIN_EDGES = 1_023
_EDGE_ACCURACY = 4_000
MAX_BINS = 2 * _BIN_EDGES + 1


def count_labels_by_score(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``positives`` and ``negatives`` for each distinct score in a group."""
    return scored_df.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def sweep_thresholds(
    counts_df: DataFrame, keys: Sequence[str], most_scores: int | None = None
) -> DataFrame:
    """Add cumulative label counts at or above each score, and label totals for the group."""
    return with_window_measures(
        counts_df.withColumn("_descending", -F.col("score")),
        keys,
        ["_descending"],
        largest_group=most_scores,
        true_positives=running_sum("positives"),
        false_positives=running_sum("negatives"),
        all_positives=group_sum("positives"),
        all_negatives=group_sum("negatives"),
    ).drop("_descending")


def count_concordant_pairs() -> Column:
    """Count pairs of a negative at this threshold and a higher-scored positive; ties count half."""
    return F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)


def compute_ranking_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    threshold: float,
    most_scores: int | None = None,
) -> DataFrame:
    """Compute exact ``roc_auc`` and ``pr_auc`` per group; both are null for single-class groups.

    ``pr_auc`` uses the trapezoidal rule, starting at recall 0 and precision 1. ``recall`` and
    ``false_positive_rate`` treat scores at or above ``threshold`` as predicted positives.
    ``most_scores`` is an optional upper bound on the number of distinct scores per group.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("true_positives")
    flagged = true_positives + F.col("false_positives")
    prev_precision = F.try_divide(
        true_positives - positives, flagged - positives - negatives
    )
    mean_precision = (
        F.coalesce(prev_precision, F.lit(1.0)) + true_positives / flagged
    ) / 2
    has_both_classes = (F.sum(positives) > 0) & (F.sum(negatives) > 0)

    def compute_flagged_rate(count: Column) -> Column:
        flagged_count = F.when(F.col("score") >= threshold, count).otherwise(0)
        return F.try_divide(F.sum(flagged_count), F.sum(count))

    roc_auc = F.sum(count_concordant_pairs()) / F.sum(positives) / F.sum(negatives)
    pr_auc = F.sum(positives * mean_precision) / F.sum(positives)
    return (
        sweep_thresholds(count_labels_by_score(scored_df, keys), keys, most_scores)
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("scored_rows"),
            F.sum(positives).alias("positives"),
            F.when(has_both_classes, roc_auc).alias("roc_auc"),
            F.when(has_both_classes, pr_auc).alias("pr_auc"),
            compute_flagged_rate(positives).alias("recall"),
            compute_flagged_rate(negatives).alias("false_positive_rate"),
        )
    )


def with_placement_value(
    df: DataFrame, keys: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's placement value: the fraction of opposite-class rows it is concordant with.

    Ties count half, so the mean equals the ROC-AUC. The value is null for single-class groups.
    ``df`` must have a ``row_id``, which is used to salt the join on frequent scores.
    """
    join_key = F.struct(*keys, "score").alias("place")
    scored_df = df.withColumn("score", F.col(score_col))
    midpoint_tpr = F.try_divide(
        F.col("true_positives") - F.col("positives") / 2, "all_positives"
    )
    midpoint_fpr = F.try_divide(
        F.col("false_positives") - F.col("negatives") / 2, "all_negatives"
    )
    by_label = F.array(midpoint_tpr, 1 - midpoint_fpr).alias("by_label")
    placements_df = sweep_thresholds(
        count_labels_by_score(scored_df, keys), keys
    ).select(join_key, by_label)
    joined_df = salted_join(
        scored_df.select(*df.columns, join_key),
        placements_df,
        "place",
        "inner",
        ["row_id"],
    )
    return joined_df.select(*df.columns, F.get("by_label", "label").alias(output_col))


def compute_roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC curve: one point per distinct score, plus an origin with a null threshold."""
    return _compute_curve_points(scored_df, keys).select(
        *keys,
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "all_positives").alias("true_positive_rate"),
        F.try_divide("false_positives", "all_negatives").alias("false_positive_rate"),
    )


def compute_precision_recall_curve(
    scored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the precision-recall curve. Its start point has a null threshold and precision 1."""
    true_positives = F.col("true_positives")
    flagged = true_positives + F.col("false_positives")
    is_start = F.isnull("threshold")
    return _compute_curve_points(scored_df, keys).select(
        *keys,
        "threshold",
        flagged.alias("flagged_rows"),
        true_positives,
        F.when(is_start, 1.0)
        .otherwise(true_positives / flagged)
        .alias("precision_rate"),
        F.when(is_start, 0.0)
        .otherwise(F.try_divide(true_positives, "all_positives"))
        .alias("recall_rate"),
    )


def find_thresholds_for_recall(
    scored_df: DataFrame, keys: Sequence[str], recall_percents: Sequence[int]
) -> DataFrame:
    """Find the highest threshold that meets each target recall, and how many rows it flags."""
    true_positives = F.col("true_positives")
    scaled_target = F.col("target_recall_pct") * F.col("all_positives")
    flagged = true_positives + F.col("false_positives")
    return (
        sweep_thresholds(count_labels_by_score(scored_df, keys), keys)
        .withColumn("target_recall_pct", F.explode(F.lit(list(recall_percents))))
        .filter(
            (100 * (true_positives - F.col("positives")) < scaled_target)
            & (scaled_target <= 100 * true_positives)
        )
        .select(
            *keys,
            "target_recall_pct",
            F.col("score").alias("threshold"),
            flagged.alias("flagged_rows"),
            (flagged / (F.col("all_positives") + F.col("all_negatives"))).alias(
                "flagged_share"
            ),
            (true_positives / flagged).alias("precision_rate"),
            (true_positives / F.col("all_positives")).alias("recall_rate"),
        )
    )


def bin_scores(scored_df: DataFrame, key: str) -> DataFrame:
    """Replace each score with its bin index, using at most ``MAX_BINS`` bins per group.

    Bin edges are quantiles of the group's positive-class scores, and a score equal to an edge gets
    its own bin. Heavily tied scores therefore stay exact, and every other bin holds under 0.2% of
    the positives, however narrow the score distribution. ``scored_df`` is read twice.
    """
    quantiles_sql = ", ".join(
        f"{step / (_BIN_EDGES + 1)}D" for step in range(1, _BIN_EDGES + 1)
    )
    quantile_levels = F.expr(f"array({quantiles_sql})")
    edges_df = (
        scored_df.filter(F.col("label") == 1)
        .groupBy(key)
        .agg(
            F.percentile_approx("score", quantile_levels, _EDGE_ACCURACY).alias(
                "_edges"
            )
        )
    )
    score, position = F.col("score"), F.col("_passed")
    # Materialize the edges so Spark has size statistics to decide whether to broadcast them.
    search_df = splittable_join(scored_df, materialize(edges_df, "edges"), key, "left")
    search_df = search_df.withColumn("_passed", F.lit(0))
    # Unroll the binary search into projections to stay in codegen and avoid copying the edges.
    for bit in reversed(range(_BIN_EDGES.bit_length())):
        next_position = position + (1 << bit)
        search_df = search_df.withColumn(
            "_passed",
            F.when(
                F.get("_edges", next_position - 1) <= score, next_position
            ).otherwise(position),
        )
    is_on_edge = F.get("_edges", position - 1).eqNullSafe(score).cast("int")
    return search_df.withColumn("score", 2 * position - is_on_edge).select(
        *scored_df.columns
    )


def _compute_curve_points(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    thresholds_df = sweep_thresholds(count_labels_by_score(scored_df, keys), keys)
    point = F.struct(
        F.col("score").alias("threshold"), "true_positives", "false_positives"
    )
    start_point = F.struct(
        F.lit(None).alias("threshold"),
        F.lit(0).alias("true_positives"),
        F.lit(0).alias("false_positives"),
    )
    is_top_score = (F.col("true_positives") == F.col("positives")) & (
        F.col("false_positives") == F.col("negatives")
    )
    points = F.when(is_top_score, F.array(start_point, point)).otherwise(F.array(point))
    return thresholds_df.select(
        *keys, "all_positives", "all_negatives", F.inline(points)
    )
