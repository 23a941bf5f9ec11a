-- uses: acute_timeline
with discharged as (
    select
        stay.organization, readmitted,
        readmitted = 1 and later.organization <> stay.organization as moved,
        avg(readmitted) over (partition by stay.encounterclass, stay.reasoncode) as risk
    from acute_timeline as stay left join encounters as later on later.encounter_id = next_id
    where stay.stop_time is not null
)
select
    organization, count(*) as discharges, sum(readmitted)::bigint as readmissions,
    count(*) filter (moved) as readmitted_elsewhere, sum(risk) as expected_readmissions,
    readmissions / nullif(expected_readmissions, 0) as observed_to_expected
from discharged
group by organization
