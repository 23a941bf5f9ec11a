-- Each condition with the chronic diseases that its description mentions.
with folded as (
    select
        *,
        translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as words
    from conditions
)
select
    patient_id, start_date, stop_date, code,
    contains(words, 'diabetes') as diabetes,
    contains(words, 'hypertension') as hypertension,
    contains(words, 'heart failure') as heart_failure
from folded
