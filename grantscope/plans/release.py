"""One current output in a fixed place.

Every refresh is written beside the one in use and counts once it is
complete, so readers of the place never see a mixture of two. The refresh it
replaces is then removed.
"""

from __future__ import annotations

import os.path

from pyspark.sql import DataFrame, SparkSession

from grantscope.plans.refresh import run_full_refresh
from grantscope.plans.views import published_views
from grantscope.sources.store import Run, folders, latest_committed_run
from grantscope.sources.tables import RawTables


class CurrentRelease:
    """The newest complete refresh under the folder ``place``.

    Refreshes that an earlier process left there are superseded but not
    removed: only what this object published is its own to delete.
    """

    def __init__(self, spark: SparkSession, place: str):
        self.spark, self.place = spark, place.rstrip("/")
        self._published: Run | None = None

    def publish(self, raw: RawTables) -> DataFrame:
        """Rebuild everything from ``raw`` and make it current; the load audit."""
        root, job = os.path.split(self.place)
        run = Run.start(self.spark, job, root)
        audit = run_full_refresh(self.spark, raw, run)
        if self._published:
            self._published.discard()
        self._published = run
        return audit

    def superseded(self) -> list[str]:
        """Folders of other refreshes under the place, for their owner to remove."""
        current = latest_committed_run(self.spark, self.place)
        return [path for path in folders(self.spark, self.place) if path != current]

    def views(self) -> dict[str, DataFrame]:
        """The published tables and the views over them, by name."""
        return published_views(self.spark, self.place)
