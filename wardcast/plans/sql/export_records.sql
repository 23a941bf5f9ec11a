-- Every export line that is not ignored, with its unquoted fields and whether it is well formed.
-- `forms` has a letter per field: d date, t timestamp, i whole number, f decimal number, s text.
with layouts(target_table, forms, patient_at, encounter_at, header) as (
    values
        ('patients', 'sddssssssff', null, null,
         'Id,BIRTHDATE,DEATHDATE,RECORD_NO,RACE,ETHNICITY,GENDER,CITY,COUNTY,'
         || 'HEALTHCARE_EXPENSES,HEALTHCARE_COVERAGE'),
        ('encounters', 'sttsssssssfffss', 4, null,
         'Id,START,STOP,PATIENT,ORGANIZATION,PROVIDER,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,'
         || 'BASE_ENCOUNTER_COST,TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION'),
        ('conditions', 'ddssss', 3, 4, 'START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION'),
        ('observations', 'tssssssss', 2, 3,
         'DATE,PATIENT,ENCOUNTER,CATEGORY,CODE,DESCRIPTION,VALUE,UNITS,TYPE'),
        ('medications', 'ddsssssffifss', 3, 5,
         'START,STOP,PATIENT,PAYER,ENCOUNTER,CODE,DESCRIPTION,BASE_COST,PAYER_COVERAGE,'
         || 'DISPENSES,TOTALCOST,REASONCODE,REASONDESCRIPTION')
),
split as (
    select
        *,
        regexp_full_match(line_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)*') as quoted_well,
        [
            nullif(nullif(if(raw ^@ '"', replace(raw[2:-2], '""', '"'), raw), ''), 'NaN')
            for raw in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] as fields
    from export_lines join layouts using (target_table)
    where line_text not in ('', header)
)
select
    line_id, file_name, target_table, line_text, fields,
    if(header ^@ 'Id,', fields[1], null) as record_id,
    fields[patient_at] as patient_id,
    fields[encounter_at] as encounter_id,
    quoted_well and len(fields) = length(forms) and list_bool_and([
        field is null or case forms[place]
            when 'd' then regexp_full_match(field, '\d{4}-\d\d-\d\d')
                and try_cast(field as date) is not null and field >= '0001'
            when 't' then try_cast(field[:10] as date) is not null and field >= '0001'
                and regexp_full_match(field, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            when 'i' then regexp_full_match(field, '-?\d+')
                and try_cast(field as bigint) is not null
            when 'f' then regexp_full_match(field, '-?\d+(\.\d+)?')
            else true
        end
        for field, place in fields
    ]) as well_formed
from split
