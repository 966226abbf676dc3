"""Channel lookups. The channel list is static, so these use CASE expressions instead of joins."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.domain import CHANNELS, DEFAULT_CHANNEL


def _map_values(
    column: str, mapping: Mapping[object, object], otherwise: object = "null"
) -> Column:
    when_clauses = " ".join(
        f"when {key!r} then {value!r}" for key, value in mapping.items()
    )
    return F.expr(f"case {column} {when_clauses} else {otherwise} end")


def channel_id() -> Column:
    """Map an order's ``channel`` name to its ID, falling back to the default channel if unknown."""
    ids = {channel.channel_name: channel.channel_id for channel in CHANNELS}
    return _map_values("channel", ids, otherwise=DEFAULT_CHANNEL.channel_id).alias(
        "channel_id"
    )


def channel_name() -> Column:
    """Map ``channel_id`` to the channel name."""
    names = {channel.channel_id: channel.channel_name for channel in CHANNELS}
    return _map_values("channel_id", names).alias("channel_name")


def channel_type() -> Column:
    """Map ``channel_id`` to the channel type."""
    types = {channel.channel_id: channel.channel_type for channel in CHANNELS}
    return _map_values("channel_id", types).alias("channel_type")
