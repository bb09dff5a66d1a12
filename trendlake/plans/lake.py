"""Folder layout of one lake and the names its tables are registered under."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    """Paths of the feed's tables under one root folder.

    The root must be shared by all executors (HDFS, object store, or a local
    folder in single-machine runs)."""
    root: str
    db: str = "video_lake"

    @property
    def landing(self) -> str:
        return f"{self.root}/raw/videos"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_raw"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver_videos"

    @property
    def daily_merges(self) -> str:
        """The snapshot table while a backfill merges day after day."""
        return f"{self.root}/silver_daily_merges"

    @property
    def listings(self) -> str:
        return f"{self.root}/region_listings"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine/silver_null_ids"

    @property
    def staging(self) -> str:
        return f"{self.root}/_staging"

    @property
    def state(self) -> str:
        return f"{self.root}/_state"

    @property
    def catalog_location(self) -> str:
        return f"{self.root}/_catalog"

    def gold(self, name: str, version: str) -> str:
        """A mart is written to a new version folder, then the catalog table
        is re-pointed to it."""
        return f"{self.root}/gold/{name}/v={version}"
