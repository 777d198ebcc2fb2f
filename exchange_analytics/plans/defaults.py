"""Default run parameters of the jobs.

They describe the daily load that follows the current source snapshot (whose
last events fall in July 2024) and the example day the business questions are
asked about. Every job takes them as arguments; these are only defaults.
"""

# The daily warehouse load: pivot day, lookback length and load stamp (UTC).
PIVOT_DATE = "2024-08-01"
OFFSET_DAYS = 30
LOAD_STAMP = "2024-08-01 03:00:00"

# The example day of the business questions, and their example currency.
QUESTION_DAY = "2024-07-15"
QUESTION_CURRENCY = "mxn"

# Login-count questions: both end days included.
LOGIN_RANGE = ("2024-07-01", "2024-07-15")

# Spread alert levels in percent; an alert needs a spread strictly above one.
ALERT_THRESHOLDS = (0.1, 0.5, 1.0)

# Frequent depositors: more than this many deposits before the day.
FREQUENT_DEPOSITS = 5
