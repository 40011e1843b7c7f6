"""Identify warehouse releases that are safe to delete.

Age alone is not enough: a raw build may serve a months-old snapshot, and each bucket of an upserted
table stays in the release that last rewrote it. This module does not delete anything.
"""

import re
from itertools import groupby

from townledger.storage.folders import Location
from townledger.storage.releases import SERVED_MARKER

# Patterns for dataset directories and release names.
_DATASET_GLOBS = ("*", "snapshots/*", "streams/*/*")
_RELEASE_NAME_PATTERN = re.compile(r"\d{8}-[0-9a-f]{12}")


def find_unused_releases(warehouse: Location, keep: int = 2) -> list[Location]:
    """Return the release directories that can be deleted without affecting readers or later jobs.

    Each dataset retains its last ``keep`` served releases and any that their metadata references.
    It also retains up to ``keep`` newer ones, which are unpublished candidates or still in progress.
    """
    if keep < 1:
        raise ValueError(f"at least one release must be kept, not {keep}")
    matches = (
        folder
        for pattern in _DATASET_GLOBS
        for folder in warehouse.glob(f"{pattern}/[0-9]*-*")
    )
    releases = [
        folder for folder in matches if _RELEASE_NAME_PATTERN.fullmatch(folder.name)
    ]
    retained_names = set()
    for _, dataset_releases in groupby(
        releases, key=lambda folder: folder.path.removesuffix(folder.name)
    ):
        retained_names |= _get_retained_releases(list(dataset_releases), keep)
    return [folder for folder in releases if folder.name not in retained_names]


def _get_retained_releases(sorted_releases: list[Location], keep: int) -> set[str]:
    served = [
        folder for folder in sorted_releases if (folder / SERVED_MARKER).exists()
    ][-keep:]
    pending = (
        sorted_releases[sorted_releases.index(served[-1]) + 1 :]
        if served
        else sorted_releases
    )
    metadata = " ".join((folder / SERVED_MARKER).read_text() for folder in served)
    return {folder.name for folder in served + pending[-keep:]} | set(
        _RELEASE_NAME_PATTERN.findall(metadata)
    )
