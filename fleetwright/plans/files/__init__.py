"""Jobs for transferring uploads and themes between environments and auditing the file inventory."""

from fleetwright.plans.files.inventory import (
    deploy_exclusions,
    folder_listing,
    folder_sizes,
    junk_file_sweep,
    missing_upload_files,
    unused_upload_files,
    upload_size_percentiles,
)
from fleetwright.plans.files.transfers import (
    deploy_theme,
    file_sync_plan,
    pull_uploads,
    pull_uploads_latest,
    pull_uploads_week,
    push_uploads,
)

__all__ = [
    "deploy_exclusions",
    "deploy_theme",
    "file_sync_plan",
    "folder_listing",
    "folder_sizes",
    "junk_file_sweep",
    "missing_upload_files",
    "pull_uploads",
    "pull_uploads_latest",
    "pull_uploads_week",
    "push_uploads",
    "unused_upload_files",
    "upload_size_percentiles",
]
