-- An episode begins at each admission that no earlier stay of the patient covers.
-- uses: acute_stays
with stays as (
    select patient_id, start_time, stop_time
    from acute_stays
    where patient_id is not null and start_time <= stop_time
),
beginnings as (
    select distinct patient_id, start_time as episode_start
    from stays as this
    where not exists (
        from stays as other
        where other.patient_id = this.patient_id
            and other.start_time < this.start_time and this.start_time <= other.stop_time
    )
)
select
    stays.patient_id, episode_start, max(stop_time) as episode_stop, count(*) as stay_count,
    coalesce(
        epoch(lead(episode_start) over (partition by stays.patient_id order by episode_start))
            - epoch(episode_stop) <= 30 * 86400,
        false
    )::int as readmitted_30d
from stays
asof join beginnings on beginnings.patient_id = stays.patient_id and start_time >= episode_start
group by stays.patient_id, episode_start
