-- uses: acute_timeline
select
    payer, year(start_time at time zone 'UTC')::int as admission_year, count(*) as readmissions,
    round(sum(total_claim_cost::decimal(38, 9)), 2)::double as total_cost,
    round(sum(payer_coverage::decimal(38, 9)), 2)::double as covered_cost
from encounters
where encounter_id in (select next_id from acute_timeline where readmitted = 1)
group by all
