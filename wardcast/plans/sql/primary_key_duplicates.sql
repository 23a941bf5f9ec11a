-- uses: export_records
select
    target_table, record_id, count(*) as line_count, count(distinct line_text) as version_count,
    min(line_id) as first_line_id
from export_records
where well_formed and record_id is not null
group by all
having line_count > 1
