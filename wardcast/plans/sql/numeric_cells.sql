-- One row per matrix row and numeric feature, with its filled and its scaled value.
-- uses: numeric_features as cells
with medians as (
    select feature, median(raw) filter (fold = 'train') as middle from cells group by all
),
complete as (
    select encounter_id, fold, feature, coalesce(raw, middle, 0) as filled
    from cells join medians using (feature)
),
moments as (
    select
        feature,
        if(min(filled) = max(filled), min(filled), avg(filled)) as centre,
        if(min(filled) = max(filled), 1, stddev_pop(filled)) as spread
    from complete
    where fold = 'train'
    group by all
)
select encounter_id, feature, filled, (filled - centre) / spread as scaled
from complete join moments using (feature)
