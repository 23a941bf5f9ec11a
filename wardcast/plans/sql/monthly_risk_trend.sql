-- uses: risk_summaries
select member as discharge_month, total_encounters, avg_risk_score, predicted_readmit_rate
from risk_summaries
where dimension = 'month' and member is not null
