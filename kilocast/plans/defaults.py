"""Default date ranges, split sizes and model parameters for the jobs."""

from datetime import date

# First day of the evaluation period; earlier dates are used for training.
EVAL_START = date(2020, 4, 1)
# Most recently fetched date range (inclusive).
RECENT_START = date(2020, 3, 1)
RECENT_END = date(2020, 4, 5)

# Number of training values per series, and input window sizes.
DAILY_SPLIT, DAILY_WINDOW = 300, 30
FEEDER_SPLIT, FEEDER_WINDOW = 1000, 20
SEQUENCE_WINDOW = 30

LAGS = 20
MOVING_AVERAGE_ROWS = 7
CONFIDENCE_LEVEL = 0.4
