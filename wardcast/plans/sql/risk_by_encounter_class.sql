-- uses: risk_summaries
select member as encounterclass, * exclude (dimension, member)
from risk_summaries
where dimension = 'class'
