"""Normalize column names for use in any file format or model, and look up options by name."""

import re
import unicodedata
from collections.abc import Iterable


def get_option(options: dict, name: str, label: str):
    """Return the named option, or raise a ValueError listing the valid names."""
    if name not in options:
        raise ValueError(f"Unknown {label} {name!r}; choose from {', '.join(options)}")
    return options[name]


def normalize_names(names: Iterable[str], prefix: str = "") -> dict[str, str]:
    """Map names to unique lowercase ASCII identifiers, independent of input order.

    Accents are stripped and non-word ASCII characters become '_'. Collisions get a numeric suffix;
    names that are already normalized take priority and keep their spelling.
    """
    base_names = {}
    for name in names:
        ascii_name = (
            unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        )
        base_names[name] = re.sub(r"\W", "_", ascii_name.lower()) or "unnamed"

    normalized, used_names = {}, set()
    for name in sorted(base_names, key=lambda name: (base_names[name] != name, name)):
        candidate, suffix = base_names[name], 1
        while candidate in used_names:
            suffix += 1
            candidate = f"{base_names[name]}_{suffix}"
        used_names.add(candidate)
        normalized[name] = prefix + candidate
    return dict(sorted(normalized.items()))
