"""Physical constants and run parameters.

Every constant here is a default that a caller may override through
``AssuranceParams``; nothing downstream hard-codes them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Conversion factors used to express oil and gas in barrels of oil equivalent.
BARRELS_PER_TONNE_OIL = 7.33
BOE_PER_MMSCF_GAS = 175.8

# A month is shut in when both readings (missing counted as 0) are at or below this.
SHUT_IN_THRESHOLD = 0.0

# Decline-fit settings: minimum usable points, warm-start decline floor, bounds on the decline.
MIN_FIT_POINTS = 3
WARM_START_DECLINE_FLOOR = 0.005
LOG_EPSILON = 1e-10
DECLINE_LOWER_BOUND = 0.0
DECLINE_UPPER_BOUND = 1.0

# Log-linear (browser-style) fit: decline floor and the fallback curve for thin units.
LOGLINEAR_DECLINE_FLOOR = 0.001
FALLBACK_QI = 100000.0
FALLBACK_DI = 0.03

# Default price (GBP per BOE) and audit threshold (percent, exclusive).
DEFAULT_PRICE_GBP = 72.5
DEFAULT_THRESHOLD_PCT = 15.0

# Severity rules of the audit log: run lengths and the large-variance bound (percent).
HIGH_RUN_LENGTH = 3
MEDIUM_RUN_LENGTH = 2
MEDIUM_VARIANCE_PCT = 25.0

# Severity by magnitude alone (browser rule): HIGH above 25 %, MEDIUM above 20 %.
MAGNITUDE_HIGH_PCT = 25.0
MAGNITUDE_MEDIUM_PCT = 20.0

# Default price sweep, GBP per BOE, used when no scenario table is given.
DEFAULT_SWEEP_PRICES = (55.0, 62.5, 72.5, 82.5, 95.0)

# Interactive grid: price 40 to 120 by 2.5, threshold 5 to 30 by 1.
GRID_PRICE_START, GRID_PRICE_STOP, GRID_PRICE_STEP = 40.0, 120.0, 2.5
GRID_THRESHOLD_START, GRID_THRESHOLD_STOP, GRID_THRESHOLD_STEP = 5.0, 30.0, 1.0


@dataclass(frozen=True)
class AssuranceParams:
    """Parameters of one assurance run."""

    price_per_boe: float = DEFAULT_PRICE_GBP
    threshold_pct: float = DEFAULT_THRESHOLD_PCT
    barrels_per_tonne: float = BARRELS_PER_TONNE_OIL
    boe_per_mmscf: float = BOE_PER_MMSCF_GAS
    shut_in_threshold: float = SHUT_IN_THRESHOLD
    min_fit_points: int = MIN_FIT_POINTS
    # Time of the decline curve: the row position t_month, or t_calendar, months since the first dated return.
    time_axis: str = "t_month"
