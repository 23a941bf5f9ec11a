-- The risk summary of every month, encounter class, reason code and county that has predictions.
with stays as (select encounter_id, encounterclass, reasoncode from encounters),
placed as (
    select 'month' as dimension, strftime(discharge_date at time zone 'UTC', '%Y-%m') as member, p.*
    from readmission_predictions as p
    union all
    select 'class', encounterclass, p.*
    from readmission_predictions as p join stays using (encounter_id)
    union all
    select 'reason', reasoncode, p.*
    from readmission_predictions as p join stays using (encounter_id)
    union all
    select 'county', county, p.*
    from readmission_predictions as p join patients using (patient_id)
)
select
    dimension, member, count(*) as total_encounters,
    round(avg(readmission_risk_score)::decimal(38, 12), 4)::double as avg_risk_score,
    sum(predicted_readmission_class)::bigint as predicted_readmissions,
    round(avg(predicted_readmission_class)::decimal(38, 12), 4)::double as predicted_readmit_rate
from placed
group by all
