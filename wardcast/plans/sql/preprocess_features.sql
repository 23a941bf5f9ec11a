-- uses: stratified_split, standard_scale, one_hot_encode
with slots as (
    select
        encounter_id, level_count,
        13 + hot_index - level_count + sum(level_count) over (
            partition by encounter_id
            order by list_position(
                ['gender', 'race', 'ethnicity', 'county', 'encounterclass', 'reasoncode'], feature
            )
        ) as hot
    from one_hot_encode
),
categories as (
    select
        encounter_id, list(hot::int order by hot) filter (hot is not null) as hot_positions,
        (13 + sum(level_count))::int as vector_size
    from slots
    group by all
),
numbers as (
    select encounter_id, list_value(*columns(* exclude (encounter_id))) as numeric_values
    from standard_scale
)
select
    encounter_id, fold, target_readmitted_30d, numeric_values,
    coalesce(hot_positions, []) as hot_positions, vector_size
from stratified_split join numbers using (encounter_id) join categories using (encounter_id)
