"""Table maintenance for frequently updated stores."""

from collections.abc import Iterator

from salesmart.storage import files
from salesmart.storage.store import Snapshot, Store, Table

# Holds staged exports before they are published, and old exports after they are replaced.
SPARE_EXPORTS = "spare_exports"

# Only small folders are compacted, so compaction stays cheap regardless of table size.
_SMALL_FILE_BYTES = 128 * 2**20


def _find_compaction_candidates(
    snapshot: Snapshot, table: Table, max_pieces: int
) -> Iterator[str]:
    for paths in snapshot.pieces(table).values():
        if len(paths) > max_pieces:
            small_paths = [
                path
                for path in paths
                if files.size(snapshot.spark, path) < _SMALL_FILE_BYTES
            ]
            if len(small_paths) > max_pieces:
                yield from small_paths


def compact(store: Store, max_pieces: int = 8) -> list[str]:
    """Compact the small folders of each partition that has too many; return affected table names."""
    compacted = []
    with store.update() as draft:
        for name, table in draft.tables.items():
            if paths := list(_find_compaction_candidates(draft, table, max_pieces)):
                draft.merge_pieces(table, paths)
                compacted.append(name)
    return compacted


def find_unused_folders(store: Store) -> list[str]:
    """Return the unreferenced folders left by earlier versions or aborted jobs.

    The library only deletes folders created by the running application, after their retention
    period. The rest are safe to delete while no job is running on the store.
    """
    snapshot = store.snapshot()
    referenced = {
        path for table in snapshot.tables.values() for path in snapshot.paths(table)
    }

    def find_unused(folder: str) -> list[str]:
        if folder in referenced:
            return []
        if not any(path.startswith(f"{folder}/") for path in referenced):
            return [folder]
        children = (
            f"{folder}/{name}" for name in files.list_names(store.spark, folder)
        )
        return [path for child in children for path in find_unused(child)]

    roots = (f"{store.root}/{name}" for name in ("tables", SPARE_EXPORTS))
    return [
        path
        for root in roots
        if files.exists(store.spark, root)
        for path in find_unused(root)
    ]
