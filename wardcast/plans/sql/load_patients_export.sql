-- uses: checked_records
select
    record_id as patient_id, fields[2]::date as birthdate, fields[3]::date as deathdate,
    fields[7] as gender, fields[5] as race, fields[6] as ethnicity, fields[9] as county,
    fields[10]::double as healthcare_expenses, fields[11]::double as healthcare_coverage
from checked_records
where target_table = 'patients' and reason is null
