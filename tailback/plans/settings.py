"""Corridor, date and map version settings for the built-in plans."""

from datetime import UTC, date, datetime

from tailback.operators.labels import Box
from tailback.operators.scoping import Corridor, DateWindow

# Road, milepost range, compass direction and bounding box of the main corridor.
MAIN_CORRIDOR = Corridor("RT000001", "Downstation", milepost_lo=28.92, milepost_hi=35.3)
MAIN_DIRECTION = "Northbound"
MAIN_BOX = Box(
    lon_min=-84.40074758438617,
    lon_max=-84.29757909632198,
    lat_min=39.238639244,
    lat_max=39.291402456,
)

RUN_DATE = date(2024, 6, 3)
WEEKLY_RUN_DATE = date(2024, 3, 18)
MANUAL_WINDOW = DateWindow.manual("2024-03-01", "2024-05-31")
RELOAD_WINDOW = DateWindow.manual("2024-01-03", "2024-05-31")
MAP_HISTORY = DateWindow.manual("2023-01-01", "2024-12-31")
FEED_PERIOD = DateWindow.manual("2024-01-01", "2024-12-31")
QUEUE_MAP_VERSION = 24.1
NEW_DELIVERIES_FROM = datetime(2024, 12, 1, tzinfo=UTC)

LABELS_HELD_OUT_FROM = datetime(2024, 9, 1, tzinfo=UTC)
DURATIONS_HELD_OUT_FROM = datetime(2024, 10, 1, tzinfo=UTC)
FORECAST_PERIOD = DateWindow.manual("2023-01-01", "2023-12-31")
FORECAST_FROM = date(2023, 12, 4)
