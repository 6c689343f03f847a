"""Published tables that keep every version, so that a bad publish can be undone.

Readers use a view.  Each publish writes a new table and then points the view
at it, which is one change in the catalog: a reader sees one version or the
other, never a mixture.  Going back points the view at a stored table again.
One job publishes at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from partwise.sources.tables import publish, qualified, quote

VERSION = "published_version"


class NoSuchVersion(LookupError):
    """A version was asked for that isn't stored."""


def stored_versions(spark: SparkSession, name: str) -> dict[int, str]:
    """The table that holds each version of ``name`` (database and view), oldest first."""
    database, view = name.split(".")
    form = re.compile(re.escape(view.lower()) + r"_v(\d+)_[0-9a-f]{8}")
    tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {quote(database)}").collect()]
    found = [(int(m[1]), f"{database}.{t}") for t in tables if (m := form.fullmatch(t.lower()))]
    return dict(sorted(found))


def current_version(spark: SparkSession, name: str) -> int | None:
    """The version that readers see; None before the first publish."""
    if not spark.catalog.tableExists(name):
        return None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(name)}").collect()}
    return int(properties[VERSION])


def _show(spark: SparkSession, name: str, version: int, table: str) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(name)} TBLPROPERTIES ('{VERSION}' = '{version}') "
        f"AS SELECT * FROM {qualified(table)}"
    )


def publish_version(
    spark: SparkSession, df: DataFrame, name: str, *, partition_by: Sequence[str] = (), tasks: int | None = None
) -> int:
    """Store ``df`` as the next version of ``name`` and show it to readers; returns its number.

    If writing fails, readers keep the version they have.  The new table's name
    is never used again, so what a failed run left behind is in nobody's way.
    """
    version = max(stored_versions(spark, name), default=0) + 1
    table = f"{name}_v{version}_{uuid.uuid4().hex[:8]}"
    publish(df, table, partition_by=partition_by, cluster_by=partition_by, mode="error", tasks=tasks)
    _show(spark, name, version, table)
    return version


def restore_version(spark: SparkSession, name: str, version: int | None = None) -> int:
    """Show a stored version again, by default the one published before the current.

    Nothing is computed or copied, and all versions stay stored.  Restoring the
    current version changes nothing.  Returns the version now shown.
    """
    stored, current = stored_versions(spark, name), current_version(spark, name)
    if version is None:
        version = max((v for v in stored if current is not None and v < current), default=None)
    if version not in stored:
        raise NoSuchVersion(f"{name} has versions {list(stored)}, not {version or 'one before the current'}")
    if version != current:
        _show(spark, name, version, stored[version])
    return version
