-- uses: category_cells
with known as (
    select feature, list_sort(list(distinct category)) as levels
    from category_cells
    where fold = 'train' and category is not null
    group by all
)
select
    encounter_id, feature, category, list_position(levels, category) - 1 as hot_index,
    coalesce(len(levels), 0)::int as level_count
from category_cells left join known using (feature)
