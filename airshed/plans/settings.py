"""Default settings for the sensor network. Jobs accept overrides as arguments."""

from datetime import UTC, date, datetime

from airshed.operators.discovery import Scope
from airshed.operators.polling import Poll

# Centre of the location search, as (lat, lon). Also the fallback for events without coordinates.
SEARCH_CENTRE = (40.0, -74.0)

# Scopes for discovery and for the polling cycle. Codes missing from the catalog are ignored.
CITY_SCOPE = Scope(centre="40,-74", radius_m=15_000, codes="PM10, no2, bogus")
CYCLE_SCOPE = Scope(bbox="-170,-30,120,60", codes="PM25, no2, bogus")

# The as-of time is fixed so that jobs over landed pages are reproducible.
POLL_CONFIG = Poll(
    as_of=datetime(2025, 3, 11, 18, tzinfo=UTC), default_coordinates=SEARCH_CENTRE
)

REPORT_WEEK_START = date(2025, 3, 3)

# Minimum number of hours with data for a day to count as covered.
MIN_HOURS_PER_DAY = 18

# Hourly mean PM2.5 concentration, in µg/m³, above which an hour counts as polluted.
PM25_LIMIT = 35.0

# Models are trained on data before this timestamp and applied to data at or after it.
TRAINING_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
