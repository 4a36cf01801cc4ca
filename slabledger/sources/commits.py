"""Commit log of numbered manifests. The latest manifest defines the current warehouse state.

Commits use optimistic concurrency: writers race for the next number, and only one can create its
file. Manifests are grouped into directories of `PER_FOLDER`, so finding the latest takes two short
listings regardless of the number of commits.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from slabledger.sources import files

PER_FOLDER = 100


@dataclass(frozen=True)
class Manifest:
    """Snapshot of the warehouse after `number` commits.

    `runs` maps each series to the name of its last completed run. `tables` maps each table to its
    current data directories, oldest first, with the number of merges that produced each one.
    """

    number: int = 0
    runs: dict[str, str] = field(default_factory=dict)
    tables: dict[str, dict[str, int]] = field(default_factory=dict)


def read_latest_manifest(spark: SparkSession, root: str) -> Manifest:
    """Return the latest published manifest, or an empty manifest if there is none."""
    for folder in reversed(files.list_names(spark, f"{root}/_runs")):
        if file_names := files.list_names(spark, f"{root}/_runs/{folder}"):
            manifest_json = files.read_text(
                spark, f"{root}/_runs/{folder}/{file_names[-1]}"
            )
            return Manifest(**json.loads(manifest_json))
    return Manifest()


def publish_manifest(spark: SparkSession, root: str, manifest: Manifest) -> bool:
    """Atomically publish `manifest`. Return False if another writer already used its number."""
    location = (
        f"{root}/_runs/{_get_manifest_folder(manifest)}/{manifest.number:010d}.json"
    )
    try:
        files.create_text(spark, location, json.dumps(asdict(manifest)))
    except FileExistsError:
        return False
    return True


def list_outdated_folders(
    spark: SparkSession, root: str, manifest: Manifest
) -> list[str]:
    """List the directories that contain only manifests older than `manifest`."""
    folders = files.list_names(spark, f"{root}/_runs")
    return [
        f"{root}/_runs/{folder}"
        for folder in folders
        if folder < _get_manifest_folder(manifest)
    ]


def _get_manifest_folder(manifest: Manifest) -> str:
    return f"{manifest.number // PER_FOLDER:08d}"
