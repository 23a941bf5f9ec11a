-- uses: messaged_encounters
select * exclude (last_message_id) from messaged_encounters
