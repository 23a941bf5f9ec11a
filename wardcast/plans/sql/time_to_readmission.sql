-- uses: readmission_base
with watched as (
    select
        patient_id,
        least(
            (select epoch(greatest(max(start_time), max(stop_time))) from encounters),
            epoch(deathdate)
        ) as watched_until
    from patients
),
exits as (
    select
        encounterclass, next_admission_date is not null as came_back,
        greatest(
            coalesce(days_to_readmission, trunc((watched_until - epoch(stop_time)) / 86400)), 0
        ) as exit_day
    from readmission_base join watched using (patient_id)
),
days as (
    select
        encounterclass, days_since_discharge,
        count(*) filter (exit_day >= days_since_discharge) as at_risk,
        count(*) filter (came_back and exit_day = days_since_discharge) as returned
    from (select *, unnest(range(91))::int as days_since_discharge from exits)
    group by all
)
select
    *,
    product(if(at_risk = 0, 1, 1 - returned / at_risk)) over (
        partition by encounterclass order by days_since_discharge
    ) as share_not_returned
from days
