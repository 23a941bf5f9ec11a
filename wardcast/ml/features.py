"""Feature matrix columns used as model inputs.

The id columns and the label are excluded. So is ``days_to_readmission``, which is only known after
the readmission and would cause target leakage.
"""

# Model inputs, in feature vector order.
NUMERIC_FEATURES = (
    "age",
    "length_of_stay",
    "prior_visits",
    "total_claim_cost",
    "active_conditions",
    "has_diabetes",
    "has_hypertension",
    "has_heart_failure",
    "avg_systolic_bp",
    "discharge_bmi",
    "unique_medications_prescribed",
    "healthcare_expenses",
    "healthcare_coverage",
)
CATEGORICAL_FEATURES = (
    "gender",
    "race",
    "ethnicity",
    "county",
    "encounterclass",
    "reasoncode",
)

FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Numeric features available 24 hours into a stay. All categorical features are available by then.
FIRST_DAY_NUMERIC_FEATURES = (
    "age",
    "prior_visits",
    "active_conditions",
    "has_diabetes",
    "has_hypertension",
    "has_heart_failure",
    "avg_systolic_bp",
    "max_bmi",
)
