"""Run parameters and the column sets that key every step."""

from __future__ import annotations

from dataclasses import dataclass

# A scope is one run's target: customer, app, platform and ad type.
SCOPE = ["customer_id", "app_id", "platform", "ad_type"]
# A job is a scope plus the store package whose ad units it controls.
JOB = SCOPE + ["package_name"]

# Percentile columns of a percentile record, in column order.
PERCENTILE_COLUMNS = ("p10", "p20", "p30", "p40", "p50", "p60", "p70", "p80", "p90")
# Name of the country field in a percentile record.
COUNTRY_FIELD = "user.country"

# Optional sections of an ad unit or experiment record, as the mediation service names them.
OPTIONAL_SECTIONS = (
    "ad_network_settings",
    "disabled_ad_network_settings",
    "frequency_capping_settings",
    "bid_floors",
    "segments",
    "banner_refresh_settings",
    "mrec_refresh_settings",
)
# Sections the floor job requests when it reads ad units.
UNIT_SECTIONS = ("ad_network_settings", "frequency_capping_settings", "bid_floors")


@dataclass(frozen=True)
class FloorPolicy:
    """Everything that parameterises a floor run.

    multiplier turns revenue per impression into CPM; values above ``cap`` are
    replaced by ``replacement`` (not clamped); units are managed when their name
    contains ``marker`` in any case and does not end in ``exclude_suffix``.
    """

    percentile_columns: tuple[str, ...] = PERCENTILE_COLUMNS
    multiplier: float = 1000.0
    cap: float = 500.0
    replacement: float = 400.0
    marker: str = "managed"
    exclude_suffix: str = "_1"
    artifact_root: str = "floors/pctl"
    unit_sections: tuple[str, ...] = UNIT_SECTIONS
    optional_sections: tuple[str, ...] = OPTIONAL_SECTIONS
    default_platform: str = "android"
    default_ad_type: str = "reward"

    @property
    def root_depth(self) -> int:
        """Number of key segments that make up the artifact root."""
        return len(self.artifact_root.split("/"))

    @property
    def required_keys(self) -> list[str]:
        """Keys a percentile object must carry in at least one record."""
        return [COUNTRY_FIELD, *self.percentile_columns]
