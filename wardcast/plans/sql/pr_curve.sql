-- uses: threshold_counts
select
    model_version, threshold, true_positives + false_positives as flagged_rows, true_positives,
    if(threshold is null, 1, true_positives / flagged_rows) as precision_rate,
    if(threshold is null, 0, true_positives / nullif(positives, 0)) as recall_rate
from threshold_counts
