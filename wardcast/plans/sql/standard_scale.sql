-- uses: numeric_cells
from (select encounter_id, feature, scaled from numeric_cells) pivot (first(scaled) for feature in (
    age, length_of_stay, prior_visits, total_claim_cost, active_conditions, has_diabetes,
    has_hypertension, has_heart_failure, avg_systolic_bp, discharge_bmi,
    unique_medications_prescribed, healthcare_expenses, healthcare_coverage
))
