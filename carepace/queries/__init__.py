"""Ready-made queries. Each takes a session and a folder of the programme's tables, and returns a DataFrame.

A query that changes a table works on its own copy in the session's shared folder. Where plain SQL can state a
query's result, a ``.sql`` file of the same name lies beside it; see ``statements``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepace.queries import (
    ingest,
    patients,
    planning,
    quality,
    reporting,
    runs,
    sending,
    tuning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query by name."""
    return {
        name: query
        for area in (
            runs,
            ingest,
            patients,
            planning,
            sending,
            quality,
            reporting,
            tuning,
        )
        for name, query in vars(area).items()
        if inspect.isfunction(query)
        and query.__module__ == area.__name__
        and not name.startswith("_")
    }
