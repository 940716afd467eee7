"""An append-only log of the settings and metrics of named runs."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from landloom.storage import Folder

_SCHEMA = (
    "run string, logged_at timestamp, metrics map<string, double>, settings string"
)


def log_run(
    output: Folder,
    run_name: str,
    metrics: dict | None = None,
    settings: dict | None = None,
):
    """Append a log entry. Each entry is a separate file, so runs can log concurrently."""
    entry = {
        "run": run_name,
        "logged_at": datetime.now(UTC).isoformat(),
        "metrics": {name: float(value) for name, value in (metrics or {}).items()},
        "settings": settings or {},
    }
    (output / "run_log").write_document(uuid.uuid4().hex, entry)


def read_run_log(output: Folder) -> DataFrame:
    """Read all log entries into a DataFrame, with the settings as a JSON string."""
    return output.spark.read.json(output.path_of("run_log"), _SCHEMA)
