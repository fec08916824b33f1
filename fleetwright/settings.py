"""Fleet configuration: the as-of timestamp, domains, plugin lists and exclude patterns."""

import os
import tomllib
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime, timedelta

PROD = "prod"
STAGE = "stage"
LOCAL = "local"

AS_OF_ENV_VAR = "FLEETWRIGHT_AS_OF"

_REMOTE_ENV_ALIASES = {
    "prod": PROD,
    "production": PROD,
    "stage": STAGE,
    "staging": STAGE,
}


def resolve_remote_env(name: str) -> str:
    """Resolve an environment alias, raising ``ValueError`` unless it refers to production or staging."""
    if name not in _REMOTE_ENV_ALIASES:
        raise ValueError(f"environment must be production or staging, not {name!r}")
    return _REMOTE_ENV_ALIASES[name]


def _default_as_of() -> datetime:
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return (
        datetime.fromisoformat(env_value)
        if env_value
        else datetime.now(UTC).replace(microsecond=0)
    )


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all jobs.

    ``as_of`` is the UTC timestamp of the table snapshot. Jobs compute ages relative to it so that reruns are
    reproducible. It defaults to the ``FLEETWRIGHT_AS_OF`` environment variable, or the current time if unset.
    """

    as_of: datetime = field(default_factory=_default_as_of)

    sites_root: str = "/srv/sites"
    local_domain: str = "localhost"
    staging_domain: str = "staging.example"
    mask_token: str = "masked"
    memory_limit: str = "512M"
    max_memory_limit: str = "1024M"
    cache_ruleset_name: str = "Fleet cache standard"

    # Whether pushes, the metadata rewrite and the corruption check parse serialized objects, as all other
    # rewrites do. If false, they treat any value containing one as plain text.
    serialized_objects: bool = False

    # Cleanup options. In rule patterns, "_" matches any single character unless strict_patterns is set.
    stale_days: int = 7
    strict_patterns: bool = False
    ignore_case: bool = False
    disabled_rules: tuple[str, ...] = ()

    # File name patterns excluded from pulls, and path segments excluded from deployments.
    upload_excludes: tuple[str, ...] = ("*.pdf", "*.docx", "*.zip")
    deploy_excludes: tuple[str, ...] = (".git", "node_modules", ".DS_Store")

    # Plugins that are never deactivated during a diagnosis.
    diagnosis_skip_list: tuple[str, ...] = ("wordfence", "akismet", "updraftplus")
    # Plugins activated and deactivated, respectively, in a local install after a pull.
    development_plugins: tuple[str, ...] = ("query-monitor", "acf-theme-code-pro")
    production_only_plugins: tuple[str, ...] = (
        "worker",
        "wp-rocket",
        "passwords-evolved",
    )
    # Plugins deactivated by a push and removed by an initial deployment.
    unshipped_plugins: tuple[str, ...] = (
        "query-monitor",
        "acf-theme-code-pro",
        "wp-seopress",
    )
    # Plugins activated and deactivated, respectively, in a local install by the full cleanup.
    profiling_plugins: tuple[str, ...] = ("query-monitor",)
    heavy_plugins: tuple[str, ...] = (
        "jetpack",
        "google-listings-and-ads",
        "woocommerce-services",
        "official-mailerlite-sign-up-forms",
        "woo-mailerlite",
        "gravitysmtp",
        "wp-seopress",
        "wp-seopress-pro",
        "akismet",
        "instagram-feed",
        "feeds-for-youtube",
        "acf-theme-code-pro",
    )

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            object.__setattr__(
                self, "as_of", self.as_of.astimezone(UTC).replace(tzinfo=None)
            )

    @property
    def stale_before(self) -> datetime:
        """The cutoff timestamp before which drafts and edit locks are considered stale."""
        return self.as_of - timedelta(days=self.stale_days)

    @property
    def stamp(self) -> str:
        """``as_of`` formatted for use in backup, log and report names."""
        return f"{self.as_of:%Y%m%d_%H%M%S}"

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys are field names."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        unknown_keys = config.keys() - {setting.name for setting in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        values = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in config.items()
        }
        return cls(**values)
