"""The three append-only source feeds from which all patient state is derived."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepace.functions.dates import instant


class Feeds(NamedTuple):
    """Raw rows of the intake, VIP arrival and outcome feeds."""

    intake: DataFrame
    vip: DataFrame
    outcomes: DataFrame

    def loaded_by(self, cutoff: datetime) -> Feeds:
        """Filter each feed to rows ingested at or before ``cutoff``."""
        return self._where(F.col("_ingested_at") <= instant(cutoff))

    def loaded_after(self, cutoff: datetime) -> Feeds:
        """Filter each feed to rows ingested after ``cutoff``, regardless of event time."""
        return self._where(F.col("_ingested_at") > instant(cutoff))

    def _where(self, condition: Column) -> Feeds:
        return Feeds(*(feed.where(condition) for feed in self))
