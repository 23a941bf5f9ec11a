-- uses: merge_encounter_updates as encounters, ml_feature_matrix
from ml_feature_matrix
