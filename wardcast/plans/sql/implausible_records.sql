with visits as (select encounter_id, patient_id as visitor, start_time, stop_time from encounters),
findings(table_name, rule, broken) as (
    select 'patients', 'death_before_birth', list(deathdate < birthdate) from patients
    union all
    select
        'encounters',
        unnest([
            'stop_before_start', 'before_birth', 'after_death', 'negative_claim',
            'coverage_above_claim'
        ]),
        unnest([
            list(stop_time < start_time), list(epoch(start_time) < epoch(birthdate)),
            list(epoch(start_time) >= epoch(deathdate + 1)), list(total_claim_cost < 0),
            list(payer_coverage > total_claim_cost)
        ])
    from encounters left join patients using (patient_id)
    union all
    select
        'observations', unnest(['before_admission', 'after_discharge', 'visit_of_other_patient']),
        unnest([
            list(observed_at < start_time), list(observed_at > stop_time),
            list(patient_id <> visitor)
        ])
    from observations left join visits using (encounter_id)
    union all
    select
        'conditions', unnest(['stop_before_start', 'visit_of_other_patient']),
        unnest([list(stop_date < start_date), list(patient_id <> visitor)])
    from conditions left join visits using (encounter_id)
    union all
    select
        'medications', unnest(['stop_before_start', 'visit_of_other_patient']),
        unnest([list(stop_date < start_date), list(patient_id <> visitor)])
    from medications left join visits using (encounter_id)
)
select
    table_name, rule, coalesce(list_count(broken), 0) as checked_rows,
    coalesce(len([finding for finding in broken if finding]), 0) as failing_rows
from findings
