with people as (select patient_id from patients where deathdate < '2020-01-01'),
visits as (select encounter_id from encounters semi join people using (patient_id)),
records as (
    select 'patients' as table_name, patient_id, null as encounter_id from patients
    union all select 'encounters', patient_id, encounter_id from encounters
    union all select 'conditions', patient_id, encounter_id from conditions
    union all select 'observations', patient_id, encounter_id from observations
    union all select 'medications', patient_id, encounter_id from medications
    union all
    select 'readmission_predictions', patient_id, encounter_id from readmission_predictions
),
judged as (
    select
        table_name, (patient_id in (from people) or encounter_id in (from visits)) is true as erased
    from records
)
select
    table_name, count(*) filter (not erased) as kept_rows, count(*) filter (erased) as removed_rows
from unnest([
    'patients', 'encounters', 'conditions', 'observations', 'medications', 'readmission_predictions'
]) as stored(table_name)
left join judged using (table_name)
group by table_name
