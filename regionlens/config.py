"""Default parameters of the coverage workload.

Every operator takes these as keyword arguments; the values here are the
defaults of the published study (New South Wales, the 2026 region edition,
2025 population, region 106 as focus region).
"""

# Study state code and the CRS of boundary coordinates.
STUDY_STATE = "1"
BOUNDARY_SRID = 7844
POINT_SRID = 4326

# Inclusive distance limit of the nearest-region fallback, in metres.
FALLBACK_MAX_METRES = 10.0

# Population year and its reference date.
POPULATION_YEAR = 2025
POPULATION_REFERENCE_DATE = "2025-06-30"
POPULATION_GEOGRAPHY = "ASGS 2021 ERP; ABS weight-one correspondence to SA4 2026"

# Findings parameters: focus region, the two region groups, top-k size.
FOCUS_REGION = "106"
METRO_GROUP_NAME = "Greater Sydney"
REST_GROUP_NAME = "Rest of NSW"
TOP_K = 3
TOP_N_SELECTION = 10

# Exact operator aliases applied after white-space cleaning (raw -> standard).
OPERATOR_ALIASES = {
    "Tesla Motors": "Tesla",
    "BP Australia": "BP",
    "NRMA Electric": "NRMA",
}
# Exact operator relabelling applied to the cleaned operator column itself.
OPERATOR_RELABEL = {"Non-Networked": "Non-networked"}

# Match methods written by region assignment.
METHOD_WITHIN = "within"
METHOD_FALLBACK = "nearest_fallback"

# Grid sizes of the spatial index (degrees for containment, metres for the
# nearest-region search). They only change performance, never results.
CELL_DEGREES = 1 / 32
BAND_DEGREES = 0.05
BAND_METRES = 2000.0
