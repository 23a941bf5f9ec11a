-- uses: risk_buckets, risk_by_county, risk_by_reason, actual_vs_predicted
select
    'risk_buckets' as report, count(*) as data_rows,
    coalesce(sum(encounter_count), 0)::bigint as predictions_covered
from risk_buckets
union all
select 'county_risk_summary', count(*), coalesce(sum(total_encounters), 0)::bigint
from risk_by_county
union all
select 'reasoncode_risk_summary', count(*), coalesce(sum(total_encounters), 0)::bigint
from risk_by_reason
union all
select 'actual_vs_pred_summary', 1, total_records from actual_vs_predicted
