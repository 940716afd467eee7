"""DuckDB SQL reference implementations that the tests compare many query results against.

They favour clarity and use brute-force pairwise comparisons where that is simplest, so they only
suit small tables. A file can reference another file's result with the `{name}` placeholder.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load `<name>.sql` and expand its placeholders. Expects views named after the input tables."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{statement(match[1])})", sql)
