"""Expire the table folders that this application wrote and has since replaced.

Without this cleanup, a stream or service that repeatedly refreshes a store would fill the disk.
Folders from earlier runs are never deleted; :func:`~salesmart.storage.upkeep.find_unused_folders`
lists those.
"""

from collections.abc import Collection
from functools import cache
from time import monotonic
from uuid import uuid4

from pyspark.sql import SparkSession

from salesmart.storage import files

RETENTION_SETTING = "spark.salesmart.store.retentionSeconds"
_ONE_DAY = 24 * 60 * 60


class OwnedFolderRegistry:
    """Tracks the folders this application created in a store and when each became unused."""

    def __init__(self, root: str):
        self._root = root
        self._unused_since: dict[str, float | None] = {}

    def new(self, table_name: str) -> str:
        """Register a unique folder for one write and return its path relative to the store root."""
        # Named like a string partition so that one scan can read partitions from multiple writes.
        folder = f"tables/{table_name}/write=w{uuid4().hex}"
        self._unused_since[folder] = None
        return folder

    def expire(self, spark: SparkSession, published: Collection[str]) -> None:
        """Given a new version's folders, delete those unused for the full retention period.

        Folders replaced by this version are always retained for readers of the previous version.
        """
        retention_seconds = float(spark.conf.get(RETENTION_SETTING, str(_ONE_DAY)))
        now = monotonic()
        referenced = {*published, *(folder.rpartition("/")[0] for folder in published)}
        for folder, unused_since in list(self._unused_since.items()):
            if folder in referenced:
                self._unused_since[folder] = None
            elif unused_since is None:
                self._unused_since[folder] = now
            elif now - unused_since >= retention_seconds:
                files.remove_owned_folder(spark, f"{self._root}/{folder}")
                del self._unused_since[folder]


@cache
def own_folders(root: str) -> OwnedFolderRegistry:
    """Return the registry shared by all store instances with this root."""
    return OwnedFolderRegistry(root)
