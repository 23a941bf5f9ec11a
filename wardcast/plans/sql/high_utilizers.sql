-- uses: acute_stays
select patient_id, gender, count(*) as total_acute_visits
from acute_stays join patients using (patient_id)
group by all
having total_acute_visits > 3
