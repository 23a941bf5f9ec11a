-- One row per matrix row and numeric feature, with the value as it is.
-- uses: folded_matrix
select encounter_id, fold, target_readmitted_30d, feature, raw::double as raw
from folded_matrix unpivot include nulls (raw for feature in (
    age, length_of_stay, prior_visits, total_claim_cost, active_conditions, has_diabetes,
    has_hypertension, has_heart_failure, avg_systolic_bp, discharge_bmi,
    unique_medications_prescribed, healthcare_expenses, healthcare_coverage
))
