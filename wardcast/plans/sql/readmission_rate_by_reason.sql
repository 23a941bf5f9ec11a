-- uses: acute_timeline
select
    reasoncode, count(*) as total_discharges, sum(readmitted)::bigint as total_readmissions,
    round((100 * avg(readmitted))::decimal(38, 10), 2)::double as readmission_rate_pct
from acute_timeline
where reasoncode is not null
group by all
having total_discharges > 5
