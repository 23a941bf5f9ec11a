-- uses: acute_stays
with pairs as (
    select
        this.encounter_id, this.patient_id, other.encounterclass,
        (epoch(this.start_time) - epoch(other.start_time)) / 86400 as days_before
    from acute_stays as this
    left join acute_stays as other
        on other.patient_id = this.patient_id
        and (other.start_time, other.encounter_id) < (this.start_time, this.encounter_id)
)
select
    encounter_id, patient_id,
    count(*) filter (days_before <= 30) as acute_stays_30d,
    count(*) filter (days_before <= 365) as acute_stays_365d,
    count(*) filter (days_before <= 180 and encounterclass = 'emergency') as emergency_visits_180d
from pairs
group by all
