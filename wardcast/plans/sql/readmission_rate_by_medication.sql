-- uses: readmission_base
select
    code, count(*) as discharges, sum(target_readmitted_30d)::bigint as readmissions,
    avg(target_readmitted_30d) as readmission_rate
from readmission_base
join (select distinct encounter_id, code from medications) using (encounter_id)
where code is not null
group by all
having discharges > 5
