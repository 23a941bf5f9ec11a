-- uses: export_records
select
    target_table, file_name, count(*) filter (well_formed) as staged_rows,
    count(*) filter (not well_formed) as malformed_rows
from export_records
group by all
