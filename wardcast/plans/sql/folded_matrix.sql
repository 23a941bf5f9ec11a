-- The matrix with each row's fold.
-- uses: ml_feature_matrix
select
    *,
    if(
        row_number() over (same_label order by md5(encounter_id || ':42'), encounter_id)
            <= round(count(*) over same_label / 5),
        'test', 'train'
    ) as fold
from ml_feature_matrix
window same_label as (partition by target_readmitted_30d)
