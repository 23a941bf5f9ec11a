-- uses: checked_records
select table_name, count(line_id) - count(reason) as loaded_rows, count(reason) as rejected_rows
from unnest([
    'patients', 'encounters', 'conditions', 'observations', 'medications', 'readmission_predictions'
]) as stored(table_name)
left join checked_records on target_table = table_name
group by table_name
