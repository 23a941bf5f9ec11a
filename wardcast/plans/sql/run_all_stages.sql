-- uses: load_clinical_exports, load_patients_export as patients
-- uses: load_encounters_export as encounters, readmission_base
with matrix as (from readmission_base semi join patients using (patient_id))
select table_name as artifact, 'load' as stage, loaded_rows as row_count
from load_clinical_exports
where table_name <> 'readmission_predictions'
union all select 'ml_feature_matrix', 'features', count(*) from matrix
union all select 'metrics', 'train', 2
union all select 'readmission_predictions', 'score', count(*) from matrix
union all
select
    'monthly_risk_summary', 'report',
    count(distinct date_trunc('month', stop_time at time zone 'UTC'))
from matrix
union all
select 'encounter_class_risk_summary', 'report', count(distinct encounterclass) from matrix
