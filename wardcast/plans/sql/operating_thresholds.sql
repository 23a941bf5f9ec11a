-- uses: threshold_counts
select
    model_version, target_recall_pct, threshold, true_positives + false_positives as flagged_rows,
    flagged_rows / (positives + negatives) as flagged_share,
    true_positives / flagged_rows as precision_rate, true_positives / positives as recall_rate
from (select *, unnest([50, 70, 80, 90, 95]) as target_recall_pct from threshold_counts)
where positives > 0 and 100 * true_positives >= target_recall_pct * positives
qualify threshold = max(threshold) over (partition by model_version, target_recall_pct)
