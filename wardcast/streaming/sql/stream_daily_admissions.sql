with first_reports as (
    from encounter_updates
    where voided is not true and start_time is not null
        and encounterclass in ('inpatient', 'emergency')
    qualify row_number() over (partition by encounter_id order by sent_at, message_id) = 1
)
select
    (start_time at time zone 'UTC')::date as admission_day, encounterclass, count(*) as admissions,
    count(*) filter (epoch(sent_at) - epoch(start_time) > 86400) as reported_late
from first_reports
group by all
