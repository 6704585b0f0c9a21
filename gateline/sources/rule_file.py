"""Load a site's rules from a TOML file. See ``examples/rules.toml`` for all settings."""

import tomllib

from pyspark.sql import SparkSession

from gateline import filesystem
from gateline.functions.times import FORMATS
from gateline.rules import Rules

_SETTING_TYPES = {
    "stations": list,
    "checks": list,
    "pins": dict,
    "gate_order": int,
    "tractor_prefix": str,
    "label_offset": int,
    "absent_value": int,
    "null_serial_is_recorded": bool,
    "time_formats": list,
}
_CHECK_KEYS = {"name", "for_cab", "rank"}


class RuleFileError(ValueError):
    """Raised when a rule file has an unknown or invalid setting, or is missing ``stations``."""


def read_rules(spark: SparkSession, path: str) -> Rules:
    """Read and validate a rule file. Mistyped settings raise instead of falling back to defaults."""
    settings = tomllib.loads(filesystem.read_text(spark, path))
    if errors := _find_validation_errors(settings):
        raise RuleFileError(f"{path}: {'; '.join(errors)}.")
    settings["checks"] = [
        (check["name"], check.get("for_cab", False), check.get("rank"))
        for check in settings.get("checks", [])
    ]
    if "time_formats" in settings:
        settings["time_formats"] = tuple(
            FORMATS[name] for name in settings["time_formats"]
        )
    return Rules.from_lists(spark, **settings)


def _find_validation_errors(settings: dict) -> list[str]:
    errors = [] if "stations" in settings else ["stations are not listed"]
    for key, value in settings.items():
        if key not in _SETTING_TYPES:
            errors.append(f"{key} is not a setting")
        elif type(value) is not _SETTING_TYPES[key]:
            errors.append(f"{key} must be of type {_SETTING_TYPES[key].__name__}")
        elif key == "checks" and not all(map(_is_check, value)):
            errors.append("each check must have a name, and may have for_cab and rank")
        elif key == "time_formats" and not (value and set(value) <= set(FORMATS)):
            errors.append(f"time_formats must be chosen from {', '.join(FORMATS)}")
    return errors


def _is_check(entry: object) -> bool:
    return isinstance(entry, dict) and "name" in entry and set(entry) <= _CHECK_KEYS
