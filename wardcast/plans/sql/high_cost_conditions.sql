with billed as (
    select description as condition_name, patient_id, total_claim_cost::decimal(38, 9) as bill
    from conditions
    join (select encounter_id, total_claim_cost from encounters) using (encounter_id)
)
select
    condition_name, count(distinct patient_id) as patient_count,
    round(sum(bill), 2)::double as total_cost
from billed
group by all
having patient_count > 10
order by total_cost desc nulls last, condition_name nulls first
limit 10
