-- The encounters after all update messages, each with the message that it last came from.
with winners as (
    from encounter_updates
    qualify row_number() over (partition by encounter_id order by sent_at desc, message_id desc) = 1
)
select *, null::bigint as last_message_id from encounters anti join winners using (encounter_id)
union all by name
select * exclude (message_id, sent_at, voided), message_id as last_message_id
from winners
where voided is not true
