-- Per version and score, the rows of each label at or above it; a null threshold starts the curve.
-- uses: scored_outcomes
with tied as (
    select
        model_version, score as threshold,
        count(*) filter (label = 1) as hits, count(*) filter (label = 0) as misses
    from scored_outcomes
    group by all
    union all
    select distinct model_version, null, 0, 0 from scored_outcomes
)
select
    model_version, threshold,
    (sum(hits) over falling)::bigint as true_positives,
    (sum(misses) over falling)::bigint as false_positives,
    (sum(hits) over (partition by model_version))::bigint as positives,
    (sum(misses) over (partition by model_version))::bigint as negatives
from tied
window falling as (partition by model_version order by threshold desc nulls first)
