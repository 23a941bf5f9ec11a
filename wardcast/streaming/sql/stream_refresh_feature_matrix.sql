-- uses: refresh_feature_matrix
from refresh_feature_matrix
