select encounter_id, count(distinct medications.code) as unique_medications_prescribed
from encounters left join medications using (encounter_id)
group by all
