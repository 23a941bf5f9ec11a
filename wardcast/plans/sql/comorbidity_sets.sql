-- uses: readmission_base
with recursive diagnoses as (
    select distinct patient_id, code
    from conditions
    where patient_id is not null and code is not null
),
held(patient_id, codes) as (
    select patient_id, [code] from diagnoses
    union all
    select patient_id, list_append(codes, code)
    from held join diagnoses using (patient_id)
    where code > codes[-1] and len(codes) < 4
)
select
    codes, count(*) as patient_count,
    count(*) filter (
        patient_id in (select patient_id from readmission_base where target_readmitted_30d = 1)
    ) as readmitted_patients
from held
where len(codes) > 1
group by codes
having patient_count >= 5
    and 100 * patient_count >= (select count(distinct patient_id) from diagnoses)
