-- uses: condition_burden
select encounter_id, active_conditions_count from condition_burden
