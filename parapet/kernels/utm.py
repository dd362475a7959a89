"""Coordinate transforms between WGS84 lon/lat and UTM metres.

Uses the Krüger series as given in Karney, "Transverse Mercator with an accuracy of a few
nanometers", Journal of Geodesy 85 (2011).
"""

import numpy as np

from parapet.kernels.shapes import Shapes

LON_LAT_EPSG = 4326

# WGS84 ellipsoid and UTM projection parameters.
SEMI_MAJOR_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING_M = 500_000.0
SOUTHERN_FALSE_NORTHING_M = 10_000_000.0

_ECCENTRICITY = np.sqrt(FLATTENING * (2 - FLATTENING))
_N = FLATTENING / (2 - FLATTENING)
_SCALED_RECTIFYING_RADIUS_M = (
    CENTRAL_SCALE * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Series coefficients: one row per harmonic, one column per power of the third flattening.
_FORWARD_COEFFICIENTS = np.array(
    [
        [1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288],
        [0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630],
        [0, 0, 61 / 240, -103 / 140, 15061 / 26880],
        [0, 0, 0, 49561 / 161280, -179 / 168],
        [0, 0, 0, 0, 34729 / 80640],
    ]
) @ _N ** np.arange(1, 6)
_INVERSE_COEFFICIENTS = np.array(
    [
        [1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512],
        [0, 1 / 48, 1 / 15, -437 / 1440, 46 / 105],
        [0, 0, 17 / 480, -37 / 840, -209 / 4480],
        [0, 0, 0, 4397 / 161280, -11 / 504],
        [0, 0, 0, 0, 4583 / 161280],
    ]
) @ _N ** np.arange(1, 6)


def is_utm(epsg: np.ndarray) -> np.ndarray:
    return np.isin(epsg // 100, (326, 327)) & (epsg % 100 >= 1) & (epsg % 100 <= 60)


def get_zone_epsg(points: np.ndarray) -> np.ndarray:
    """Return the EPSG code of the UTM zone containing each point."""
    zone = np.minimum(
        np.floor((np.nan_to_num(points.real) + 180) / 6).astype(int) + 1, 60
    )
    return np.where(points.imag < 0, 32700, 32600) + zone


def _central_meridian(epsg: np.ndarray) -> np.ndarray:
    return 6 * (epsg % 100) - 183


def _false_origin(epsg: np.ndarray) -> np.ndarray:
    return FALSE_EASTING_M + 1j * SOUTHERN_FALSE_NORTHING_M * (epsg > 32700)


def _sum_sine_series(coefficients: np.ndarray, angle: np.ndarray) -> np.ndarray:
    """Sum ``coefficients[k - 1] * sin(2 * k * angle)`` using Clenshaw's recurrence."""
    phase = np.exp(2j * angle)
    inverse_phase = 1 / phase
    twice_cosine = phase + inverse_phase
    current = 0
    previous = 0
    for coefficient in coefficients[::-1]:
        current, previous = coefficient + twice_cosine * current - previous, current
    return current * (phase - inverse_phase) * -0.5j


def _to_conformal_tangent(tangent: np.ndarray) -> np.ndarray:
    """Convert the tangent of a geodetic latitude to the tangent of its conformal latitude."""
    secant = np.sqrt(1 + tangent**2)
    sigma = np.sinh(_ECCENTRICITY * np.arctanh(_ECCENTRICITY * tangent / secant))
    return tangent * np.sqrt(1 + sigma**2) - sigma * secant


def to_metres(points: np.ndarray, epsg: np.ndarray) -> np.ndarray:
    lon = np.radians(points.real - _central_meridian(epsg))
    tangent = _to_conformal_tangent(np.tan(np.radians(points.imag)))
    cos_lon = np.cos(lon)
    angle = np.arctan2(tangent, cos_lon) + 1j * np.arcsinh(
        np.sin(lon) / np.sqrt(tangent**2 + cos_lon**2)
    )
    return _false_origin(epsg) + 1j * _SCALED_RECTIFYING_RADIUS_M * np.conj(
        angle + _sum_sine_series(_FORWARD_COEFFICIENTS, angle)
    )


def to_degrees(points: np.ndarray, epsg: np.ndarray) -> np.ndarray:
    angle = 1j * np.conj(points - _false_origin(epsg)) / _SCALED_RECTIFYING_RADIUS_M
    angle = angle - _sum_sine_series(_INVERSE_COEFFICIENTS, angle)
    sinh_eta = np.sinh(angle.imag)
    cos_xi = np.cos(angle.real)
    tangent = conformal_tangent = np.sin(angle.real) / np.hypot(sinh_eta, cos_xi)
    one_minus_e2 = 1 - _ECCENTRICITY**2
    for _ in range(3):
        estimate = _to_conformal_tangent(tangent)
        derivative = (
            one_minus_e2
            * np.sqrt((1 + estimate**2) * (1 + tangent**2))
            / (1 + one_minus_e2 * tangent**2)
        )
        tangent = tangent + (conformal_tangent - estimate) / derivative
    lon = _central_meridian(epsg) + np.degrees(np.arctan2(sinh_eta, cos_xi))
    return lon - 360 * np.rint(lon / 360) + 1j * np.degrees(np.arctan(tangent))


def transform_points(
    points: np.ndarray, source_epsg: np.ndarray, target_epsg: np.ndarray
) -> np.ndarray:
    """Reproject points between lon/lat and UTM zones. Points already in the target CRS are unchanged."""
    points = points.copy()
    for transform, epsg in (to_degrees, source_epsg), (to_metres, target_epsg):
        needs_transform = (epsg != LON_LAT_EPSG) & (source_epsg != target_epsg)
        points[needs_transform] = transform(
            points[needs_transform], epsg[needs_transform]
        )
    return points


def project(shapes: Shapes, epsg: np.ndarray) -> Shapes:
    """Project lon/lat shapes to metres, using the UTM zone given for each row."""
    return shapes.moved(to_metres(shapes.points, epsg[shapes.point_row]))
