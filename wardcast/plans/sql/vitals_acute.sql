-- uses: vital_readings, acute_stays
select
    encounter_id, avg(reading) filter (is_systolic) as avg_systolic_bp,
    max(reading) filter (is_bmi) as discharge_bmi
from acute_stays left join vital_readings using (encounter_id)
group by all
