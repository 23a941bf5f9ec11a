-- uses: folded_matrix
select encounter_id, target_readmitted_30d, fold from folded_matrix
