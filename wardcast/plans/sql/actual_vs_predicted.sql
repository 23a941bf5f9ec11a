-- uses: readmission_base
with pairs as (
    select target_readmitted_30d = 1 as happened, predicted_readmission_class = 1 as foreseen
    from readmission_predictions join readmission_base using (encounter_id)
    where predicted_readmission_class is not null
)
select
    count(*) as total_records,
    count(*) filter (happened) as actual_positives,
    count(*) filter (foreseen) as predicted_positives,
    count(*) filter (foreseen and happened) as true_positives,
    count(*) filter (foreseen and not happened) as false_positives,
    count(*) filter (happened and not foreseen) as false_negatives,
    count(*) filter (not foreseen and not happened) as true_negatives
from pairs
