"""Column expressions and small DataFrame helpers shared by the jobs."""

from .columns import (
    email_local_part,
    json_username,
    on_days,
    seeded_hash,
    seeded_index,
    stable_uuid,
    utc_day,
)
from .positions import positions_within

__all__ = ["email_local_part", "json_username", "on_days", "seeded_hash", "seeded_index", "stable_uuid", "utc_day",
           "positions_within"]
