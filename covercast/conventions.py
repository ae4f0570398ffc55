"""Column names and defaults shared by the restaurant jobs."""

STORE_ID = "air_store_id"
HPG_STORE_ID = "hpg_store_id"
DATE = "visit_date"
VISITORS = "visitors"

# Reservation value columns, common to both source systems.
VISIT_AT = "visit_datetime"
RESERVED_AT = "reserve_datetime"
PARTY_SIZE = "reserve_visitors"

STORE_DATE_KEY = [STORE_ID, DATE]
TIME_SORT_KEYS = [DATE, STORE_ID]

# Sentinel value for missing model features.
MISSING = -1

# Default random seed for shuffling, holdout splits and models.
SEED = 524
