-- uses: risk_summaries
select member as county, total_encounters, avg_risk_score, predicted_readmit_rate
from risk_summaries
where dimension = 'county'
