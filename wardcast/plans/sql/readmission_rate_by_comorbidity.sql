-- uses: ml_feature_matrix
select
    has_diabetes, has_hypertension, has_heart_failure, count(*) as discharges,
    count(distinct patient_id) as patient_count, avg(target_readmitted_30d) as readmission_rate,
    avg(length_of_stay) as avg_length_of_stay, avg(unique_medications_prescribed) as avg_medications
from ml_feature_matrix
group by cube (has_diabetes, has_hypertension, has_heart_failure)
having discharges > 0
