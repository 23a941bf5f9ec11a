-- uses: numeric_features
with years as (
    select
        feature, year(stop_time at time zone 'UTC')::int as discharge_year,
        count(raw) as value_count, avg((raw is null)::int) as missing_share, avg(raw) as mean_value,
        if(count(distinct raw) > 1, stddev_pop(raw), null) as deviation
    from numeric_features join encounters using (encounter_id)
    group by all
)
select
    this.* exclude (deviation), (this.mean_value - last.mean_value) / last.deviation as mean_shift
from years as this
left join years as last
    on last.feature = this.feature and last.discharge_year = this.discharge_year - 1
