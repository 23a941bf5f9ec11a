-- uses: ml_feature_matrix
select target_readmitted_30d, count(*) as row_count from ml_feature_matrix group by all
