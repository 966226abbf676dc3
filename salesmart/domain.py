"""Business reference data: customer segments, order statuses and sales channels."""

from typing import NamedTuple


class Channel(NamedTuple):
    channel_id: int
    channel_name: str
    channel_type: str


# Valid customer segments.
SEGMENTS = ("Retail", "Wholesale", "Online")

# Valid order statuses. Only completed orders count as revenue.
COMPLETED = "completed"
RETURNED = "returned"
CANCELLED = "cancelled"
STATUSES = (COMPLETED, RETURNED, CANCELLED)

# Sales channels. Orders with a missing or unknown channel default to the first.
CHANNELS = (
    Channel(1, "online", "digital"),
    Channel(2, "mobile_app", "digital"),
    Channel(3, "store", "physical"),
)
DEFAULT_CHANNEL = CHANNELS[0]
CHANNEL_NAMES = tuple(channel.channel_name for channel in CHANNELS)
CHANNEL_TYPES = ("digital", "physical")
