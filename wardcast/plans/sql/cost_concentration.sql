-- uses: acute_stays
with spending as (
    select sum(total_claim_cost::decimal(38, 9)) as spent
    from acute_stays
    where patient_id is not null
    group by patient_id
    having spent is not null
),
ranked as (
    select
        spent, row_number() over (order by spent desc) as place, count(*) over () as everyone,
        sum(spent) over () as all_spent
    from spending
)
select
    top_percent, count(*) as patient_count, round(sum(spent), 2)::double as total_cost,
    sum(spent)::double / nullif(all_spent, 0)::double as cost_share
from (select *, unnest([1, 5, 10, 20, 50, 100]) as top_percent from ranked)
where place <= ceil(everyone * top_percent / 100)
group by top_percent, all_spent
