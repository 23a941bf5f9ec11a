-- The observations of blood pressure and body mass index, with their text read as a number.
select
    encounter_id, observed_at,
    contains(
        translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'systolic blood pressure'
    ) as is_systolic,
    description = 'Body Mass Index' as is_bmi,
    if(value_text is null, null, coalesce(try_cast(regexp_extract(
        value_text, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1
    ) as double), 0)) as reading
from observations
where is_systolic or is_bmi
