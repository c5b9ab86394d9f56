"""JSONPath manifests that map JSON values to table columns."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from playledger.warehouse.spec import TableSpec

# The keys of a log record, in the order of the event staging columns.
EVENT_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

# Matches one path segment: ['key'], ["key"], .key or [index].
PATH_SEGMENT_PATTERN = r"""\['([^'?]+)'\]|\["([^"?]+)"\]|\.([^.\[]+)|\[[0-9]+\]"""


class ManifestError(ValueError):
    """Raised when a manifest is malformed or does not match its table's schema."""


def plain_key(path: str) -> str | None:
    """Return the key if ``path`` refers to a top-level key, otherwise ``None``."""
    match = re.fullmatch(rf"\$(?:{PATH_SEGMENT_PATTERN})", path)
    return match[match.lastindex] if match and match.lastindex else None


@dataclass(frozen=True)
class Manifest:
    """JSON paths such as ``$['userId']``, mapped to table columns by position."""

    paths: tuple[str, ...]

    def __post_init__(self) -> None:
        for path in self.paths:
            if not isinstance(path, str) or not re.fullmatch(
                rf"\$(?:{PATH_SEGMENT_PATTERN})+", path
            ):
                raise ManifestError(f"not a JSON path: {path!r}")

    @classmethod
    def from_json(cls, document: str) -> Manifest:
        """Parse a document of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
        try:
            paths = json.loads(document)["jsonpaths"]
        except (ValueError, KeyError, TypeError) as error:
            raise ManifestError(
                'a manifest is a JSON object with a "jsonpaths" list'
            ) from error
        if not isinstance(paths, list):
            raise ManifestError('"jsonpaths" must be a list')
        return cls(tuple(paths))

    @classmethod
    def of_keys(cls, keys: Iterable[str]) -> Manifest:
        """Build a manifest from top-level keys."""
        return cls(tuple(f"$['{key}']" for key in keys))

    def to_json(self) -> str:
        return json.dumps({"jsonpaths": self.paths}, indent=2)

    @property
    def top_level_keys(self) -> list[str]:
        """The distinct top-level keys referenced by the manifest's paths."""
        prefixes = (
            re.match(rf"\$(?:{PATH_SEGMENT_PATTERN})", path)[0] for path in self.paths
        )
        return list(dict.fromkeys(filter(None, map(plain_key, prefixes))))

    def check_fits(self, spec: TableSpec) -> None:
        if len(self.paths) != len(spec.fields):
            raise ManifestError(
                f"the manifest has {len(self.paths)} paths, "
                f"but {spec.name} has {len(spec.fields)} columns"
            )


EVENT_MANIFEST = Manifest.of_keys(EVENT_KEYS)
