-- uses: label_distribution
from label_distribution
