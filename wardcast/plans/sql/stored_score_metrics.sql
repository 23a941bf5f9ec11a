-- ROC-AUC follows from the rank sum of the positives, tied rows sharing their mean rank.
-- uses: scored_outcomes, pr_curve
with ranked as (
    select *, (rank() over rising + count(*) over rising) / 2 as mean_rank
    from scored_outcomes
    window rising as (partition by model_version order by score)
),
versions as (
    select
        model_version, count(*) as scored_rows, count(*) filter (label = 1) as positives,
        sum(mean_rank * label) as rank_sum, count(*) filter (label = 1 and score >= 0.5) as caught,
        positives not in (0, scored_rows) as has_both
    from ranked
    group by model_version
),
strips as (
    select
        model_version,
        (recall_rate - lag(recall_rate) over falling)
            * (precision_rate + lag(precision_rate) over falling) / 2 as area
    from pr_curve
    window falling as (partition by model_version order by threshold desc nulls first)
)
select
    model_version, scored_rows, positives,
    if(has_both, (rank_sum / positives - (positives + 1) / 2) / (scored_rows - positives), null)
        as roc_auc,
    if(has_both, caught / positives, null) as recall,
    if(has_both, area, null) as pr_auc
from versions
join (select model_version, sum(area) as area from strips group by all) using (model_version)
