select
    race, gender, count(*) as patient_count,
    round(avg(healthcare_expenses)::decimal(38, 8), 2)::double as avg_lifetime_expenses
from patients
group by all
