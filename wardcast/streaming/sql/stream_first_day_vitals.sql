-- uses: acute_stays, vital_readings
select
    encounter_id, count(*) filter (is_systolic) as systolic_readings,
    avg(reading) filter (is_systolic) as avg_systolic_bp, max(reading) filter (is_bmi) as max_bmi
from acute_stays join vital_readings using (encounter_id)
where reading is not null
    and observed_at >= start_time and epoch(observed_at) - epoch(start_time) < 86400
group by all
