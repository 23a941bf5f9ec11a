with versions as (from encounters union all by name select distinct * from encounter_updates)
select
    encounter_id, row_number() over in_order as version_no, message_id, sent_at as valid_from,
    lead(sent_at) over in_order as valid_to, voided is true as voided,
    * exclude (encounter_id, message_id, sent_at, voided)
from versions
window in_order as (partition by encounter_id order by sent_at nulls first, message_id)
