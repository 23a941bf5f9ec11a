-- uses: readmission_base, charlson_weights, recent_acute_use
select
    (
        case
            when length_of_stay >= 14 then 7
            when length_of_stay >= 7 then 5
            when length_of_stay >= 1 then least(floor(length_of_stay), 4)
            else 0
        end
        + if(encounterclass = 'emergency', 3, 0)
        + if(charlson >= 4, 5, coalesce(charlson, 0))
        + least(emergency_visits_180d, 4)
    )::int as lace_points,
    count(*) as discharges, sum(target_readmitted_30d)::bigint as readmissions,
    avg(target_readmitted_30d) as readmission_rate
from readmission_base
left join charlson_weights using (encounter_id)
join recent_acute_use using (encounter_id)
group by all
