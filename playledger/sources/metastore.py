"""Register warehouse tables as views in the Spark catalog so they can be queried with SQL.

Each view lists the folders of one table snapshot. Views are updated atomically with
``ALTER VIEW``, so readers see either the old snapshot or the new one.
"""

import hashlib
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from playledger.tables import CORE_TABLES, RANKING_STAGE, SONG_KEYS, Table

# Update dimensions first so that facts are never visible before the rows they reference.
DECLARED_TABLES = (SONG_KEYS, *CORE_TABLES.values(), RANKING_STAGE)

# Views are shared by all sessions in an application. This lock serializes updates across threads.
VIEWS_LOCK = threading.RLock()

_ROOT = "playledger.root"
_STATE = "playledger.state"


def update_table_views(
    spark: SparkSession,
    root: str,
    paths_by_table: Mapping[Table, Iterable[str]],
    take_over: bool,
) -> None:
    """Point each table's view at the given folders of the warehouse at ``root``.

    Views that are missing or belong to another warehouse are skipped unless ``take_over`` is set.
    """
    for table, paths in paths_by_table.items():
        name = table.qualified_name
        query = _build_view_query(table, paths)
        desired = {_ROOT: _sha256_hex(root), _STATE: _sha256_hex(query)}
        exists = spark.catalog.tableExists(name)
        current = (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()) if exists else {}
        )
        if not desired.items() <= current.items() and (
            take_over or current.get(_ROOT) == desired[_ROOT]
        ):
            create_or_alter_view(spark, name, query)
            properties = ", ".join(
                f"'{key}' = '{value}'" for key, value in desired.items()
            )
            spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({properties})")


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or atomically replace its definition if it already exists."""
    with VIEWS_LOCK:
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
            spark.sql(f"CREATE VIEW {name} AS {query}")


def _build_view_query(table: Table, paths: Iterable[str]) -> str:
    """Build a query over ``paths``, combining each warehouse's folders into one glob pattern."""
    table_dir = f"/{table.namespace}/{table.name}/"
    patterns, by_root = [], defaultdict(list)
    for path in sorted(paths):
        root, is_managed, folder = path.rpartition(table_dir)
        (by_root[root] if is_managed else patterns).append(folder)
    patterns += [
        f"{root}{table_dir}{{{','.join(folders)}}}" for root, folders in by_root.items()
    ]
    if not patterns:
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    return " UNION ALL ".join(
        f"SELECT {', '.join(table.casts)} FROM parquet.`{pattern.replace('`', '``')}`"
        for pattern in patterns
    )


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
