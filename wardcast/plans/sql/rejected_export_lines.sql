-- uses: checked_records
select line_id, file_name, target_table, reason, line_text
from checked_records
where reason is not null
