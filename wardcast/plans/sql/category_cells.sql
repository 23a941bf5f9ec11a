-- One row per matrix row and categorical feature, with its filled value.
-- uses: folded_matrix
with cells as (
    select encounter_id, fold, feature, raw
    from folded_matrix unpivot include nulls (
        raw for feature in (gender, race, ethnicity, county, encounterclass, reasoncode)
    )
),
modes as (
    select feature, raw as commonest
    from cells
    where fold = 'train' and raw is not null
    group by feature, raw
    qualify row_number() over (partition by feature order by count(*) desc, raw) = 1
)
select encounter_id, fold, feature, coalesce(raw, commonest) as category
from cells left join modes using (feature)
