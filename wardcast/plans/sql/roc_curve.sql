-- uses: threshold_counts
select
    model_version, threshold, true_positives, false_positives,
    true_positives / nullif(positives, 0) as true_positive_rate,
    false_positives / nullif(negatives, 0) as false_positive_rate
from threshold_counts
