-- uses: checked_records
select
    fields[1]::date as start_date, fields[2]::date as stop_date, patient_id, fields[4] as payer,
    encounter_id, fields[6] as code, fields[7] as description, fields[8]::double as base_cost,
    fields[9]::double as payer_coverage, fields[10]::bigint as dispenses,
    fields[11]::double as totalcost, fields[12] as reasoncode
from checked_records
where target_table = 'medications' and reason is null
