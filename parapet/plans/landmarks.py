"""Areas of interest used by the example queries."""

from parapet.cities.config import City
from parapet.functions.boxes import Box
from parapet.functions.geometry import polygon_wkb

SYDNEY = City("sydney", Box(150.5, -34.2, 151.5, -33.5))

# The central business districts of four Australian cities.
CBDS = {
    "sydney": Box(151.19, -33.88, 151.22, -33.86),
    "melbourne": Box(144.95, -37.82, 144.98, -37.80),
    "brisbane": Box(153.02, -27.48, 153.05, -27.45),
    "perth": Box(115.84, -31.96, 115.87, -31.93),
}

# A concave study area around Sydney, with a hole over part of the centre.
STUDY_AREA = polygon_wkb(
    [(150.7, -34.3), (151.7, -34.3), (151.7, -33.4), (151.205, -33.87), (150.7, -33.4)],
    Box(151.19, -33.88, 151.22, -33.872).corners,
)
