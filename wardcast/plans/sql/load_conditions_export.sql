-- uses: checked_records
select
    fields[1]::date as start_date, fields[2]::date as stop_date, patient_id, encounter_id,
    fields[5] as code, fields[6] as description
from checked_records
where target_table = 'conditions' and reason is null
