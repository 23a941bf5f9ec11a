with pointers as (
    select 'encounters' as child_table, patient_id, null as encounter_id from encounters
    union all select 'conditions', patient_id, encounter_id from conditions
    union all select 'observations', patient_id, encounter_id from observations
    union all select 'medications', patient_id, encounter_id from medications
    union all select 'readmission_predictions', patient_id, encounter_id
        from readmission_predictions
    -- A row without pointers keeps an empty table in the result.
    union all select unnest([
        'encounters', 'conditions', 'observations', 'medications', 'readmission_predictions'
    ]), null, null
),
checked as (
    select
        child_table, 'patient_id' as child_column, 'patients' as parent_table,
        patient_id as pointer, patient_id in (select patient_id from patients) as found
    from pointers
    union all
    select
        child_table, 'encounter_id', 'encounters', encounter_id,
        encounter_id in (select encounter_id from encounters)
    from pointers
    where child_table <> 'encounters'
)
select
    child_table, child_column, parent_table, count(pointer) as checked_rows,
    count(pointer) filter (not found) as orphan_rows,
    count(distinct pointer) filter (not found) as orphan_keys
from checked
group by all
