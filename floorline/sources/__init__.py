"""Readers for the floor job's inputs: run requests, the object listing, percentile objects and unit exports."""

from floorline.sources.jobs import normalize_jobs
from floorline.sources.listing import (
    artifact_paths,
    filter_artifact_keys,
    latest_artifact,
    scan_artifact_listing,
)
from floorline.sources.percentiles import (
    parse_percentile_objects,
    percentile_file_status,
    read_percentile_files,
)
from floorline.sources.tables import FloorTables
from floorline.sources.units import (
    first_listed_units,
    scan_ad_unit_experiments,
    scan_ad_units,
)

__all__ = [
    "FloorTables",
    "artifact_paths",
    "filter_artifact_keys",
    "first_listed_units",
    "latest_artifact",
    "normalize_jobs",
    "parse_percentile_objects",
    "percentile_file_status",
    "read_percentile_files",
    "scan_ad_unit_experiments",
    "scan_ad_units",
    "scan_artifact_listing",
]
