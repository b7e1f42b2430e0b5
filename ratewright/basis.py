"""The pricing basis: constants and code lists shared by all jobs."""

# Per-claim cap on a segment's cost, in euros; the excess is treated as a large loss.
CLAIM_CAP = 16793.70

# The policy table has no date, so ids are hashed into accident years with these percentages.
ACCIDENT_YEAR_WEIGHTS = {2017: 30, 2018: 35, 2019: 35}
ACCIDENT_YEARS = tuple(ACCIDENT_YEAR_WEIGHTS)
BASE_YEAR = ACCIDENT_YEARS[0]
LATEST_YEAR = ACCIDENT_YEARS[-1]

MIN_DRIVER_AGE = 18
MAX_DRIVER_AGE = 100
# The policy system encodes an unknown vehicle age as this value or higher, or as a negative number.
UNKNOWN_VEHICLE_AGE = 99

# Codes expected from the policy system.
FUELS = ("Regular", "Diesel")
AREAS = ("A", "B", "C", "D", "E", "F")
BRANDS = tuple(f"B{number}" for number in range(1, 15))

# Minimum policy counts for a burning cost to be considered reliable.
RELIABLE_CELL_POLICIES = 500
RELIABLE_BAND_POLICIES = 3000

# Relative change in burning cost beyond which prices are reviewed.
MOVEMENT_THRESHOLD = 0.20
# Cumulative share of losses that defines the core of a Pareto ranking.
CORE_LOSS_SHARE = 0.80
TARGET_LOSS_RATIO = 0.70

# Data quality thresholds: minimum fraction of the baseline volume, and maximum null percentage.
VOLUME_FLOOR = 0.90
NULL_RATE_LIMIT_PCT = 5.0

# Claim severity quantiles used to choose a cap.
SEVERITY_QUANTILES = {
    "p50": 0.5,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p99_5": 0.995,
    "p99_9": 0.999,
}

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96
