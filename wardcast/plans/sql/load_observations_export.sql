-- uses: checked_records
select
    fields[1]::timestamptz as observed_at, patient_id, encounter_id, fields[5] as code,
    fields[6] as description, fields[7] as value_text, fields[8] as units, fields[9] as value_type
from checked_records
where target_table = 'observations' and reason is null
