-- uses: checked_records
select
    record_id as encounter_id,
    fields[2]::timestamptz as start_time, fields[3]::timestamptz as stop_time,
    patient_id, fields[5] as organization, fields[6] as provider, fields[7] as payer,
    fields[8] as encounterclass, fields[9] as code, fields[10] as description,
    fields[11]::double as base_encounter_cost, fields[12]::double as total_claim_cost,
    fields[13]::double as payer_coverage, fields[14] as reasoncode
from checked_records
where target_table = 'encounters' and reason is null
