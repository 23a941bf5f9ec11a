select encounter_id, (epoch(stop_time) - epoch(start_time)) / 86400 as length_of_stay_days
from encounters
where encounterclass = 'inpatient'
