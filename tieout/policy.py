"""Business defaults. Every job that uses one also takes it as a parameter."""

# Two amounts agree when they differ by at most this much.
TOLERANCE = 1000

# A difference strictly above this quantile of all differences is an anomaly.
ANOMALY_QUANTILE = 0.99

# The ledger is expected to book a loan within this many days of its disbursement.
BOOKING_DAYS = 30
