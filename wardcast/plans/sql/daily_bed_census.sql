with stays as (
    select
        organization, (start_time at time zone 'UTC')::date as admitted,
        (stop_time at time zone 'UTC')::date as discharged
    from encounters
    where encounterclass = 'inpatient' and organization is not null
        and start_time <= coalesce(stop_time, start_time)
),
periods as (
    select organization, min(admitted) as first_day, max(coalesce(discharged, admitted)) as last_day
    from stays
    group by organization
),
days as (
    select organization, first_day + unnest(range(last_day - first_day + 1))::int as census_day
    from periods
)
select
    organization, census_day,
    count(*) filter (admitted = census_day) as admissions,
    count(*) filter (discharged = census_day) as discharges,
    count(*) filter (admitted <= census_day and census_day < discharged) as occupied_beds,
    count(*) filter (admitted <= census_day and discharged is null) as open_stays
from days join stays using (organization)
group by all
