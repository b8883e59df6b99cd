"""Default scheduling parameters for the daily jobs.

Jobs never read the system clock, so every run is reproducible. A scheduler passes its own ``run_time``; the CLI
passes the current time.
"""

from datetime import datetime

RUN_TIME = datetime(2025, 5, 16, 9)

# First and last day, as offsets from the run date.
TRAINING_DAYS = (-160, -15)
FORECAST_DAYS = (-12, -1)
# Lookback days before the forecast period, read only to provide history.
HISTORY_DAYS = 4
# Range of stored lead times, in days, used by the daily jobs.
DAILY_LEADS = (0, 2)
