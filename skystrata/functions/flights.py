"""Shared reporting definitions of flown, cancelled, late and on-time flights."""

# A flight whose ``cancelled`` is null is neither flown nor cancelled.
IS_FLOWN = "(cancelled = 0)"
IS_CANCELLED = "(cancelled = 1)"

# A flight whose delay is null is neither late nor on time.
LATE_MINUTES = 15
IS_LATE = f"(dep_delay_minutes >= {LATE_MINUTES})"
IS_ON_TIME = f"({IS_FLOWN} AND NOT {IS_LATE})"
HAS_KNOWN_DELAY = f"({IS_FLOWN} AND dep_delay_minutes IS NOT NULL)"

FLOWN_DELAY = f"if({IS_FLOWN}, dep_delay_minutes, NULL)"
ROUTE_LABEL = "concat(origin_code, '-', dest_code)"
