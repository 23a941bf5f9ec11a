-- uses: vital_readings
select encounter_id, max(reading) as discharge_bmi
from vital_readings semi join encounters using (encounter_id)
where is_bmi
group by all
