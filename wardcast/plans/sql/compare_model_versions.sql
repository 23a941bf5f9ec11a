-- uses: readmission_base
with latest as (
    select
        model_version, encounter_id, readmission_risk_score as score,
        target_readmitted_30d as label
    from readmission_predictions join readmission_base using (encounter_id)
    where score is not null
    qualify 1 = row_number() over (
        partition by model_version, encounter_id order by scored_at desc, prediction_id desc
    )
),
shared as (
    select
        a.model_version as version_a, b.model_version as version_b, encounter_id, a.label,
        a.score as score_a, b.score as score_b
    from latest as a join latest as b using (encounter_id)
    where a.model_version < b.model_version
),
-- Against what share of the encounters with the other label each one is ranked right.
placements as (
    select
        this.version_a, this.version_b, this.encounter_id, this.label,
        avg((1 + sign(this.score_a - other.score_a) * (this.label - other.label)) / 2) as by_a,
        avg((1 + sign(this.score_b - other.score_b) * (this.label - other.label)) / 2) as by_b
    from shared as this
    left join shared as other
        on other.version_a = this.version_a and other.version_b = this.version_b
        and other.label = 1 - this.label
    group by all
)
select
    version_a, version_b, count(*) as shared_encounters, sum(label)::bigint as positives,
    avg(by_a) as roc_auc_a, avg(by_b) as roc_auc_b, avg(by_b - by_a) as auc_difference,
    sqrt(
        var_samp(by_b - by_a) filter (label = 1) / positives
        + var_samp(by_b - by_a) filter (label = 0) / (shared_encounters - positives)
    ) as standard_error,
    auc_difference - 1.96 * standard_error as lower_bound,
    auc_difference + 1.96 * standard_error as upper_bound
from placements
group by version_a, version_b
