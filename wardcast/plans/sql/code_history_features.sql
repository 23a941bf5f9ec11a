-- uses: readmission_base
with events as (
    select patient_id, 'conditions' as source, code, start_date as event_day from conditions
    union all select patient_id, 'medications', code, start_date from medications
    union all
    select patient_id, 'observations', code, (observed_at at time zone 'UTC')::date
    from observations
),
pairs as (
    select encounter_id, source, code, (stop_time at time zone 'UTC')::date - event_day as days_ago
    from readmission_base join patients using (patient_id) join events using (patient_id)
)
select encounter_id, source, code, count(*) as event_count, min(days_ago)::int as days_since_last
from pairs
where code is not null and days_ago between 1 and 365
group by all
