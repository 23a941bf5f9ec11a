with filled as (
    select 'patients' as table_name, count(*) as row_count, count(columns(*)) from patients
    union all by name
    select 'encounters' as table_name, count(*) as row_count, count(columns(*)) from encounters
    union all by name
    select 'conditions' as table_name, count(*) as row_count, count(columns(*)) from conditions
    union all by name
    select 'observations' as table_name, count(*) as row_count, count(columns(*)) from observations
    union all by name
    select 'medications' as table_name, count(*) as row_count, count(columns(*)) from medications
    union all by name
    select 'readmission_predictions' as table_name, count(*) as row_count, count(columns(*))
    from readmission_predictions
)
select table_name, column_name, row_count, row_count - present as null_count
from filled unpivot (present for column_name in (columns(* exclude (table_name, row_count))))
