-- uses: condition_burden, acute_stays
from condition_burden semi join acute_stays using (encounter_id)
