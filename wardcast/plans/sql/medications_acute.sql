-- uses: polypharmacy, acute_stays
from polypharmacy semi join acute_stays using (encounter_id)
