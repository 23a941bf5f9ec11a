-- The summed weights of the comorbidities that are active when each acute stay begins.
-- uses: acute_stays
with forms (disease, weight, words) as (
    values
        ('infarction', 1, 'myocardial infarction|heart attack'),
        ('brain_vessels', 1, 'cerebrovascular|stroke|transient isch'),
        ('limb_vessels', 1, 'peripheral (vascular|arter)'),
        ('diabetes', 1, 'diabetes'),
        ('diabetes', 2, 'diabetic|diabetes( mellitus)? with |due to .*diabetes'),
        ('heart_failure', 2, 'heart failure'),
        ('lungs', 2, 'chronic obstructive|copd|emphysema|chronic bronchitis|asthma'),
        ('liver_or_kidneys', 2, 'cirrhosis|chronic (hepatitis|liver|kidney|renal)'),
        ('liver_or_kidneys', 4, '(liver|hepatic|kidney|renal) failure'),
        ('liver_or_kidneys', 4, 'end.stage (liver|kidney|renal)|portal hypertension'),
        ('cancer', 2, 'cancer|carcinoma|malignan|lymphoma|leuka?emia'),
        ('cancer', 6, 'metasta'),
        ('dementia', 3, 'dementia|alzheimer'),
        ('connective_tissue', 3, 'connective tissue|lupus|rheumatoid|scleroderma'),
        ('aids', 4, 'acquired immun')
),
gravest as (
    select stay.encounter_id, disease, max(weight) as weight
    from conditions
    join forms on regexp_matches(description, '(?i)(^|[^a-z])(' || words || ')')
    join acute_stays as stay using (patient_id)
    where (start_time at time zone 'UTC')::date >= start_date
        and (start_time at time zone 'UTC')::date < coalesce(stop_date, 'infinity')
    group by all
)
select encounter_id, sum(weight) as charlson from gravest group by all
