-- uses: high_risk_roster, monthly_risk_trend, risk_by_encounter_class
select 'high_risk_patients' as report, count(*) as data_rows, count(*) as predictions_covered
from high_risk_roster
union all
select 'monthly_risk_summary', count(*), coalesce(sum(total_encounters), 0)::bigint
from monthly_risk_trend
union all
select 'encounter_class_risk_summary', count(*), coalesce(sum(total_encounters), 0)::bigint
from risk_by_encounter_class
