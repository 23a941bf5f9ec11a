"""Continuity of care: prior utilization, the LACE index and post-discharge follow-up."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.clinical.cohort import (
    ACUTE_CLASSES,
    LABEL,
    acute,
    with_timeline_measures,
    discharges,
    filter_by_class,
    is_stay,
    readmission_base,
    with_readmission,
)
from wardcast.clinical.diagnoses import compute_daily_condition_deltas
from wardcast.functions.numbers import flag
from wardcast.functions.times import MICROS_PER_DAY, days_between
from wardcast.operators.ordered import (
    WindowMeasure,
    next_value,
    running_sum,
    with_window_measures,
    sum_before,
)

# Utilization measure -> (lookback window in days, encounter classes to count).
LOOKBACKS = {
    "acute_stays_30d": (30, ACUTE_CLASSES),
    "acute_stays_365d": (365, ACUTE_CLASSES),
    "emergency_visits_180d": (180, ("emergency",)),
}

# Encounter classes that qualify as follow-up visits, and the follow-up window in days.
ROUTINE_CLASSES = ("ambulatory", "outpatient", "wellness", "home", "virtual")
FOLLOW_UP_DAYS = 14

# LACE index scoring (van Walraven et al., CMAJ 2010): points by minimum length of stay in days,
# points for an emergency admission, and the cap on points for recent emergency visits.
_LENGTH_OF_STAY_POINTS = {1: 1, 2: 2, 3: 3, 4: 4, 7: 5, 14: 7}
_EMERGENCY_POINTS = 3
_MAX_VISIT_POINTS = 4
# Charlson comorbidities used by LACE: disease -> {severity weight: description regex}.
# Only the highest matching weight per disease counts; a total of 4 or more scores 5 points.
_COMORBIDITIES = {
    "infarction": {1: "myocardial infarction|heart attack"},
    "brain_vessels": {1: "cerebrovascular|stroke|transient isch"},
    "limb_vessels": {1: "peripheral (vascular|arter)"},
    "diabetes": {
        1: "diabetes",
        2: "diabetic|diabetes( mellitus)? with |due to .*diabetes",
    },
    "heart_failure": {2: "heart failure"},
    "lungs": {2: "chronic obstructive|copd|emphysema|chronic bronchitis|asthma"},
    "liver_or_kidneys": {
        2: "cirrhosis|chronic (hepatitis|liver|kidney|renal)",
        4: "(liver|hepatic|kidney|renal) failure|end.stage (liver|kidney|renal)"
        "|portal hypertension",
    },
    "cancer": {2: "cancer|carcinoma|malignan|lymphoma|leuka?emia", 6: "metasta"},
    "dementia": {3: "dementia|alzheimer"},
    "connective_tissue": {3: "connective tissue|lupus|rheumatoid|scleroderma"},
    "aids": {4: "acquired immun"},
}
_HIGH_COMORBIDITY, _HIGH_COMORBIDITY_POINTS = 4, 5


def compute_prior_utilization(encounters: DataFrame) -> DataFrame:
    """For each acute stay, count the patient's prior stays that began in each lookback window.

    Days are 24-hour periods. Ties on start time are broken by ascending encounter ID.
    """
    stays = acute(encounters)
    utilization = with_timeline_measures(
        stays, _build_expiry_events(stays), **_utilization_measures()
    )
    return utilization.select("encounter_id", "patient_id", *LOOKBACKS)


def lace_points(encounters: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return each discharge's label and LACE index, a rule-based readmission risk score.

    Comorbidities are matched against the descriptions of conditions active at admission.
    """
    comorbidity_predicates = {
        f"{disease}_{weight}": F.col("description").rlike(f"(?i)(^|[^a-z])({pattern})")
        for disease, patterns_by_weight in _COMORBIDITIES.items()
        for weight, pattern in patterns_by_weight.items()
    }
    stays = acute(encounters)
    condition_deltas = compute_daily_condition_deltas(
        conditions, comorbidity_predicates
    )
    events = _build_expiry_events(stays).unionByName(
        condition_deltas, allowMissingColumns=True
    )
    active_counts = {name: running_sum(f"_{name}") for name in comorbidity_predicates}
    cohort = discharges(
        with_readmission(stays, events, **_utilization_measures(), **active_counts)
    )

    charlson_score = sum(
        F.greatest(
            F.lit(0),
            *[weight * flag(F.col(f"{name}_{weight}") > 0) for weight in weights],
        )
        for name, weights in _COMORBIDITIES.items()
    )
    length_of_stay = F.col("length_of_stay")
    lace_score = (
        F.greatest(
            *[
                flag(length_of_stay >= min_days) * points
                for min_days, points in _LENGTH_OF_STAY_POINTS.items()
            ]
        )
        + flag(F.col("encounterclass") == "emergency") * _EMERGENCY_POINTS
        + F.when(
            charlson_score >= _HIGH_COMORBIDITY, _HIGH_COMORBIDITY_POINTS
        ).otherwise(charlson_score)
        + F.least("emergency_visits_180d", F.lit(_MAX_VISIT_POINTS)).cast("int")
    )
    return cohort.select("encounter_id", lace_score.alias("lace_points"), LABEL)


def find_first_follow_up(encounters: DataFrame) -> DataFrame:
    """Find the patient's first routine visit after each discharge.

    ``followed_up`` is 1 if that visit is within ``FOLLOW_UP_DAYS`` and before the next acute stay.
    Discharges and visits are unioned into one timeline to avoid a many-to-many join per patient.
    Discharges with a null ``patient_id`` never match a visit.
    """
    event_time = F.col("moment")
    is_discharge = F.col("is_discharge")
    discharge_events = readmission_base(encounters).withColumn(
        "moment", F.col("stop_time")
    )
    visits = filter_by_class(encounters, ROUTINE_CLASSES).withColumn(
        "moment", F.col("start_time")
    )
    events = (
        visits.dropna(subset=["patient_id", "moment"])
        .unionByName(discharge_events, allowMissingColumns=True)
        .select("encounter_id", "patient_id", "moment", "next_admission_date", LABEL)
        .withColumn("is_discharge", F.isnotnull(LABEL))
    )
    timelines = with_window_measures(
        events,
        ["patient_id"],
        ["moment", "is_discharge", "encounter_id"],
        follow_up_date=next_value("moment", among=~is_discharge),
    )
    days_to_follow_up = days_between(event_time, "follow_up_date")
    readmitted_first = (
        flag(F.col("next_admission_date") <= F.col("follow_up_date")) == 1
    )
    return timelines.filter(is_discharge).select(
        "encounter_id",
        "patient_id",
        event_time.alias("discharge_date"),
        "follow_up_date",
        days_to_follow_up.cast("int").alias("days_to_follow_up"),
        flag((days_to_follow_up <= FOLLOW_UP_DAYS) & ~readmitted_first).alias(
            "followed_up"
        ),
        LABEL,
    )


def _lookback_flag(name: str) -> Column:
    has_patient_and_start = F.isnotnull("patient_id") & F.isnotnull("start_time")
    return flag(
        has_patient_and_start & F.col("encounterclass").isin(*LOOKBACKS[name][1])
    )


def _build_expiry_events(stays: DataFrame) -> DataFrame:
    """Emit an event at the first timestamp a stay falls out of each applicable lookback window."""

    def build_expiry_event(name: str) -> Column:
        lookback_days, _ = LOOKBACKS[name]
        expires_at = F.timestamp_micros(
            F.unix_micros("start_time") + lookback_days * MICROS_PER_DAY + 1
        )
        event = F.struct(expires_at.alias("start_time"), F.lit(name).alias("leaves"))
        return F.when(_lookback_flag(name) == 1, event)

    return stays.select(
        "patient_id", F.inline(F.array(*map(build_expiry_event, LOOKBACKS)))
    ).dropna()


def _utilization_measures() -> dict[str, WindowMeasure]:
    def build_delta(name: str) -> Column:
        return F.when(is_stay(), _lookback_flag(name)).when(F.col("leaves") == name, -1)

    return {name: sum_before(build_delta(name)) for name in LOOKBACKS}
