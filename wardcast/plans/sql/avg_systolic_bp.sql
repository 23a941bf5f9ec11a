-- uses: vital_readings
select encounter_id, avg(reading) as avg_systolic_bp
from vital_readings semi join encounters using (encounter_id)
where is_systolic
group by all
