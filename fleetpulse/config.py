"""Parameters shared by every job, kept in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

# Labels that appear in the data and in the dashboard output, kept as text:
# unknown, route suffix, over-speed, low speed, free-flowing, slow, congested.
UNKNOWN = "未知"
ROUTE_SUFFIX = "路"
OVER_SPEED = "超速"
LOW_SPEED = "低速"
FREE_FLOW = "通畅"
SLOW = "缓行"
CONGESTED = "拥堵"

# Motion states and map marker colours.
MOVING = "moving"
PARKING = "parking"
OFFLINE = "offline"
GREEN = "green"
RED = "red"

# Dashboard key/value store keys.
KEY_ONLINE = "bus:indicators:online_count"
KEY_TOP_LINES = "bus:indicators:top5_lines"
KEY_AVG_SPEED = "bus:indicators:avg_speed"
KEY_STATUS = "bus:indicators:status_dist"
KEY_CLOCK = "bus:latest_time"
KEY_POSITION_PREFIX = "bus:latest:"
KEY_ALERT_LIST = "bus:alerts:list"


@dataclass(frozen=True)
class MonitorConfig:
    """Thresholds, window sizes and fleet constants.

    Times in the feed are local wall-clock times in ``local_zone``; instants
    (broker arrival, write times) are UTC.
    """

    local_zone: str = "+08:00"
    window_seconds: int = 60
    slide_size_seconds: int = 360
    slide_step_seconds: int = 120
    high_speed: float = 60.0
    low_speed: float = 20.0
    free_flow_above: float = 35.0
    slow_from: float = 25.0
    fleet_size: int = 90
    top_k: int = 5
    tolerance_seconds: int = 30
    feed_size: int = 50
    indicator_ttl_seconds: int = 120
    coordinate_scale: float = 600000.0


DEFAULT_CONFIG = MonitorConfig()
