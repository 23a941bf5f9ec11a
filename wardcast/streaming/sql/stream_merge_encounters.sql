-- uses: messaged_encounters
from messaged_encounters
