-- uses: stratified_split
with train as (select target_readmitted_30d from stratified_split where fold = 'train')
select
    target_readmitted_30d, count(*) as train_rows,
    (select count(*) from train) / (2 * train_rows) as balanced_weight,
    (select count(*) from train where target_readmitted_30d = 0) / train_rows as boosting_weight
from train
group by target_readmitted_30d
