-- uses: publish_risk_reports, publish_risk_summaries, stored_score_metrics
select report || '.csv' as path, data_rows, predictions_covered
from (from publish_risk_reports union all from publish_risk_summaries)
union all
select 'metrics.json', count(*), null from stored_score_metrics
