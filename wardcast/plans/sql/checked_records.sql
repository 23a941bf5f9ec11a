-- Each export record with the reason for which it is refused; null if it loads.
-- uses: export_records
with keyed as (
    select
        *,
        case
            when not well_formed then 'malformed'
            when target_table not in ('patients', 'encounters') then null
            when record_id is null then 'missing_key'
            when line_id > min(line_id) over (partition by target_table, record_id, well_formed)
                then 'duplicate_key'
        end as own_fault
    from export_records
),
people as (
    select record_id from keyed where target_table = 'patients' and own_fault is null
),
visits as (
    select record_id
    from keyed
    where target_table = 'encounters' and own_fault is null
        and (patient_id is null or patient_id in (from people))
)
select
    *,
    case
        when own_fault is not null then own_fault
        when patient_id is not null and patient_id not in (from people) then 'orphan'
        when encounter_id is not null and encounter_id not in (from visits) then 'orphan'
    end as reason
from keyed
