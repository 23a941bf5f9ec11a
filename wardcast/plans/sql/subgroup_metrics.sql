-- uses: scored_outcomes
with members as (
    select
        model_version, unnest(['gender', 'race', 'ethnicity']) as attribute,
        unnest([gender, race, ethnicity]) as subgroup, score, label
    from scored_outcomes join patients using (patient_id)
),
ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mean_rank
    from members
    window rising as (partition by model_version, attribute, subgroup order by score)
)
select
    model_version, attribute, subgroup, count(*) as scored_rows,
    count(*) filter (label = 1) as positives,
    avg((score >= 0.5)::int) filter (label = 1) as recall,
    avg((score >= 0.5)::int) filter (label = 0) as false_positive_rate,
    (avg(mean_rank) filter (label = 1) - (positives + 1) / 2) / nullif(scored_rows - positives, 0)
        as roc_auc
from ranked
group by model_version, attribute, subgroup
