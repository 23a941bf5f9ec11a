-- The encounters that make up the cohort.
from encounters where encounterclass in ('inpatient', 'emergency')
