-- uses: numeric_features
with ranked as (
    select
        feature, target_readmitted_30d as label,
        (rank() over rising + count(*) over rising) / 2 as mean_rank
    from numeric_features
    where raw is not null
    window rising as (
        partition by feature order by if(feature = 'avg_systolic_bp', round(raw, 9), raw)
    )
)
select
    feature, count(*) as value_count,
    (avg(mean_rank) filter (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
        as roc_auc
from ranked
group by feature
