"""Date and time literals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(moment: datetime) -> Column:
    """A wall-clock moment as a ``timestamp_ntz`` literal.

    Record times such as ``created_at`` carry no time zone; comparing them
    with a zone-aware literal would shift the moment by the session's or the
    machine's offset. The literal is built from text, so no zone applies.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
