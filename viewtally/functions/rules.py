"""Labelling rules that can be configured without code changes."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields

from viewtally.functions import labels


@dataclass(frozen=True)
class Rules:
    """Labelling configuration. Settings fully replace their defaults; conflicts are rejected.

    ``device_names`` lists the exact names for each device class other than TV. ``tv_genres`` lists
    the lower-case primary genres treated as TV. ``duration_corrections`` maps incorrect durations
    in the title lookup to the correct minutes. ``spellings`` maps content types to display labels,
    and ``duration_ranges`` maps minutes to range labels.
    """

    device_names: Mapping[str, Sequence[str]] = field(
        default_factory=labels.DEVICE_NAMES.copy
    )
    tv_genres: Sequence[str] = labels.TV_GENRES
    duration_corrections: Mapping[int, int] = field(
        default_factory=labels.DURATION_CORRECTIONS.copy
    )
    spellings: Mapping[str, str] = field(default_factory=dict)
    duration_ranges: Mapping[int, str] = field(
        default_factory=labels.DURATION_RANGES.copy
    )

    def __post_init__(self) -> None:
        type_checks = {
            "device_names": _is_mapping_of(self.device_names, str, (list, tuple))
            and all(map(_is_string_list, self.device_names.values())),
            "tv_genres": _is_string_list(self.tv_genres),
            "duration_corrections": _is_mapping_of(self.duration_corrections, int, int),
            "spellings": _is_mapping_of(self.spellings, str, str),
            "duration_ranges": _is_mapping_of(self.duration_ranges, int, str),
        }
        _raise_if_any(
            "settings of the wrong form",
            [name for name in type_checks if not type_checks[name]],
        )
        devices = [name for names in self.device_names.values() for name in set(names)]
        _raise_if_any("devices in several classes", _find_duplicates(devices))
        _raise_if_any(
            "TV genres not in lower case", [g for g in self.tv_genres if g != g.lower()]
        )
        corrections = {
            old: new for old, new in self.duration_corrections.items() if old != new
        }
        _raise_if_any(
            "durations that are both a slip and a correction",
            corrections.keys() & corrections.values(),
        )
        _raise_if_any(
            "unknown content types", self.spellings.keys() - set(labels.CONTENT_TYPES)
        )
        display_labels = [
            self.spellings.get(label, label).lower() for label in labels.CONTENT_TYPES
        ]
        _raise_if_any(
            "spellings of several content types", _find_duplicates(display_labels)
        )

    def __str__(self) -> str:
        return "the standard rules" if self == Rules() else repr(self)

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> "Rules":
        """Build rules from parsed JSON, converting duration keys from strings to integers."""
        _raise_if_any(
            "unknown settings",
            settings.keys() - {setting.name for setting in fields(cls)},
        )
        duration_settings = {
            name: {
                int(minutes): mapped_value for minutes, mapped_value in value.items()
            }
            for name, value in settings.items()
            if name.startswith("duration_") and isinstance(value, Mapping)
        }
        return cls(**{**settings, **duration_settings})


def _is_mapping_of(
    value: object, key_type: type, value_type: type | tuple[type, ...]
) -> bool:
    return isinstance(value, Mapping) and all(
        isinstance(key, key_type) and isinstance(entry, value_type)
        for key, entry in value.items()
    )


def _is_string_list(value: object) -> bool:
    return isinstance(value, list | tuple) and all(
        isinstance(entry, str) for entry in value
    )


def _find_duplicates(values: Iterable[str]) -> list[str]:
    return [value for value, count in Counter(values).items() if count > 1]


def _raise_if_any(message: str, invalid_values: Iterable[object]) -> None:
    if sorted_values := sorted(map(str, invalid_values)):
        raise ValueError(f"{message}: {', '.join(sorted_values)}")


DEFAULT_RULES = Rules()
