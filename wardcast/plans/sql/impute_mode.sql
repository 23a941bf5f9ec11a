-- uses: category_cells
from (select encounter_id, feature, category from category_cells) pivot (
    first(category) for feature in (gender, race, ethnicity, county, encounterclass, reasoncode)
)
