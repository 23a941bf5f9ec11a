-- uses: risk_summaries
select member as reasoncode, total_encounters, avg_risk_score, predicted_readmit_rate
from risk_summaries
where dimension = 'reason' and member is not null and total_encounters >= 10
