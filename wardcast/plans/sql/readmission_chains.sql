-- Each chain is walked from its first stay, one link at a time.
-- uses: acute_timeline
with recursive links as (
    select encounter_id, next_id from acute_timeline where readmitted = 1 and patient_id is not null
),
walked(head, encounter_id, step) as (
    select encounter_id, encounter_id, 1
    from links
    where encounter_id not in (select next_id from links)
    union all
    select head, next_id, step + 1 from walked join links using (encounter_id)
)
select
    head as first_encounter_id, last(encounter_id order by step) as last_encounter_id, patient_id,
    count(*) as encounter_count, first(start_time order by step) as chain_start,
    last(stop_time order by step) as chain_stop,
    round(sum(total_claim_cost::decimal(38, 9)), 2)::double as total_cost
from walked join encounters using (encounter_id)
group by head, patient_id
