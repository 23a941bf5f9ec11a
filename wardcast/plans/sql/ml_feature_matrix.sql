-- uses: readmission_base, age_at_encounter, active_conditions_acute, vitals_acute, polypharmacy
select
    encounter_id, patient_id, gender, race, ethnicity, county, age_at_encounter as age,
    encounterclass, reasoncode, length_of_stay, prior_visits, days_to_readmission, total_claim_cost,
    active_conditions_count as active_conditions, has_diabetes, has_hypertension, has_heart_failure,
    avg_systolic_bp, discharge_bmi, unique_medications_prescribed,
    healthcare_expenses, healthcare_coverage, target_readmitted_30d
from readmission_base
join patients using (patient_id)
join age_at_encounter using (encounter_id, patient_id)
join active_conditions_acute using (encounter_id)
join vitals_acute using (encounter_id)
join polypharmacy using (encounter_id)
