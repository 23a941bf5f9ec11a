select
    encounterclass, count(*) as total_encounters,
    round(sum(total_claim_cost::decimal(38, 9)), 2)::double as aggregate_cost
from encounters
group by all
