-- Every acute stay with its place in the patient's timeline, the stay after it and the label.
-- uses: acute_stays
select
    *,
    row_number() over timeline - 1 as earlier_stays,
    lead(encounter_id) over timeline as next_id,
    lead(start_time) over timeline as next_start,
    (epoch(next_start) - epoch(stop_time)) / 86400 as gap_days,
    coalesce(gap_days <= 30, false)::int as readmitted
from acute_stays
window timeline as (partition by patient_id order by start_time nulls first, encounter_id)
