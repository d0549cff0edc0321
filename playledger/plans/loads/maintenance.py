"""Warehouse setup, small-file compaction and play log deduplication."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from playledger.functions.aggregates import total
from playledger.functions.times import truncate_to_month
from playledger.loading import open_target
from playledger.operators.balance import colocate_with_salt
from playledger.operators.keys import filter_new_rows, require_unique_key, union_by_name
from playledger.plans.loads.sync import sync
from playledger.plans.rankings.report import LIVE_REPORT_VIEW, LIVE_REPORT_QUERY
from playledger.runtime import run_in_parallel, new_scratch_path
from playledger.sources.inputs import Inputs
from playledger.sources.metastore import VIEWS_LOCK, create_or_alter_view
from playledger.sources.warehouse import MIXED_PARTITION, Warehouse, append, replace
from playledger.tables import (
    APPLIED_LISTS,
    CORE_TABLES,
    PLAYS,
    QUARANTINE,
    RANKING_STAGE,
    SLOT_KEY,
    SONG_KEYS,
    UNTRACKED_PLAYS,
    Table,
)

# Tables that accumulate a new folder with every load or micro-batch.
INCREMENTAL_TABLES = (*CORE_TABLES.values(), UNTRACKED_PLAYS, APPLIED_LISTS, QUARANTINE)


def overwrite_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]
) -> None:
    """Overwrite tables with the given rows, matched by column name and cast to the declared types.

    A null or duplicate key in any table raises ``KeyViolation`` before anything is written.
    The play log is exempt because it contains plays without a track, which can be duplicated.
    """
    conformed = {table: table.conform(df) for table, df in dfs_by_table.items()}
    run_in_parallel(
        warehouse.spark,
        lambda table: require_unique_key(
            conformed[table], table.key, table.qualified_name
        ),
        [table for table in conformed if table is not PLAYS],
    )
    warehouse.commit(*(replace(table, df) for table, df in conformed.items()))


def register_sql_views(warehouse: Warehouse) -> None:
    """Register the tables for SQL clients, and the top-50 report as the view ``reporting.top_50``.

    Every subsequent commit repoints the registered names to the new snapshot.
    """
    spark = warehouse.spark
    if not warehouse.layout(SONG_KEYS):
        warehouse.commit(replace(SONG_KEYS, Inputs(spark, warehouse.root).song_keys()))
    warehouse.declare()
    create_or_alter_view(spark, LIVE_REPORT_VIEW, LIVE_REPORT_QUERY)


def live_report_view(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Register the SQL views, run a load, and return the report rows it added or removed.

    Both snapshots are read through the view. A row whose catalog details changed appears twice,
    once as removed and once as added.
    """
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    with VIEWS_LOCK:
        register_sql_views(warehouse)
        # A query is pinned to the files that the view referenced when the query was created.
        before = spark.sql(f"SELECT *, -1 AS surplus FROM {LIVE_REPORT_VIEW}")
        sync(inputs, warehouse)
        after = spark.sql(f"SELECT *, 1 AS surplus FROM {LIVE_REPORT_VIEW}")
    columns = after.columns[:-1]
    change_type = F.when(F.col("surplus") > 0, "added").otherwise("removed")
    changes = F.explode(
        F.array_repeat(change_type, F.abs("surplus").cast("int"))
    ).alias("change")
    # The report has no track id, so use these two columns to colocate each track's rows.
    snapshots = colocate_with_salt(
        before.union(after), ["track_name", "tempo"], SLOT_KEY
    )
    net_counts = snapshots.groupBy(*columns, "lane").agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.select(changes, *columns)


def warehouse_create(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Create the five core tables from existing rows, and return a profile of their columns.

    They are registered for SQL in the ``source`` namespace, with an empty ranking table in
    ``staging``.
    """
    inputs = Inputs(spark, location)
    warehouse = Warehouse(spark, target or new_scratch_path(spark, "warehouse"))
    core_dfs = {table: inputs.table(table) for table in CORE_TABLES.values()}
    empty_dfs = {table: table.empty(spark) for table in (RANKING_STAGE, APPLIED_LISTS)}
    overwrite_tables(warehouse, core_dfs | empty_dfs)
    warehouse.declare()
    return union_by_name(
        describe_columns(table.name, warehouse.read(table)) for table in core_dfs
    )


def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column of ``df`` with its position, type, row count and null count."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compact_plays(warehouse: Warehouse, months: Collection[str] | None = None) -> None:
    """Compact monthly play log partitions, removing duplicates and plays without a track.

    ``months`` are month start dates such as ``2024-03-01``; the default is all months. Plays
    without a track are moved to a separate table in the same commit.
    """
    plays = warehouse.read(PLAYS, months).distinct()
    has_track = F.col("track_id").isNotNull()
    existing_untracked = warehouse.read(UNTRACKED_PLAYS, months)
    new_untracked = filter_new_rows(
        plays.where(~has_track), existing_untracked, UNTRACKED_PLAYS.key
    )
    warehouse.commit(
        replace(PLAYS, plays.where(has_track), months),
        append(UNTRACKED_PLAYS, new_untracked),
    )


def play_log_compaction(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Compact the play log, and return a row count reconciliation for each rewritten month."""
    warehouse = open_target(Inputs(spark, location), target)
    plays_before = union_by_name(
        warehouse.read(table, months) for table in (PLAYS, UNTRACKED_PLAYS)
    )
    compact_plays(warehouse, months)

    def group_by_month(df: DataFrame) -> GroupedData:
        return df.groupBy(truncate_to_month(F.col("played_at")).alias("month_start"))

    counts = [
        group_by_month(plays_before).agg(F.count("*").alias("rows_read")),
        group_by_month(warehouse.read(UNTRACKED_PLAYS, months)).agg(
            F.count("*").alias("rows_set_aside")
        ),
        group_by_month(warehouse.read(PLAYS, months)).agg(
            F.count("*").alias("rows_kept"),
            F.count_distinct("listener_id").alias("listeners"),
        ),
    ]
    duplicate_count = total("rows_read") - total("rows_kept") - total("rows_set_aside")
    return (
        union_by_name(counts)
        .groupBy("month_start")
        .agg(
            *(
                total(name).alias(name)
                for name in ("rows_read", "rows_kept", "rows_set_aside")
            ),
            duplicate_count.alias("copies_dropped"),
            total("listeners").alias("listeners"),
        )
    )


def compact_tables(
    warehouse: Warehouse, tables: Iterable[Table], most_folders: int = 4
) -> dict[Table, list[str] | None]:
    """Compact every partition that spans more than ``most_folders`` folders, in one commit.

    A table with adopted files is fully rewritten, which partitions it. Row data is unchanged.
    Returns each table's rewritten partitions, where ``None`` means all of them.
    """
    partitions_by_table, changes = {}, []
    for table in tables:
        layout = warehouse.layout(table)
        fragmented = [
            name for name, folders in layout.items() if len(folders) > most_folders
        ]
        partitions_by_table[table] = partitions = (
            None if MIXED_PARTITION in layout else fragmented
        )
        if partitions != []:
            df = warehouse.read(table, partitions)
            # The commit already repartitions tables with fine-grained partitioning.
            output_df = df if table.partitioned_by.is_fine else df.hint("rebalance")
            changes.append(replace(table, output_df, partitions))
    if changes:
        warehouse.commit(*changes)
    return partitions_by_table


def warehouse_compaction(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    most_folders: int = 4,
) -> DataFrame:
    """Compact small files left by loads, and return file and row counts per rewritten partition.

    Partitions with at most ``most_folders`` folders are neither read nor written, so the job can
    run often. All rows are preserved, including duplicates. Run it between loads: if two jobs
    modify a partition concurrently, the second to commit fails and must be retried.
    """
    warehouse = open_target(Inputs(spark, location), target)
    snapshots = {"before": Warehouse(spark, warehouse.root), "after": warehouse}
    rewritten = compact_tables(warehouse, INCREMENTAL_TABLES, most_folders)
    row_locations = union_by_name(
        snapshot.read(table, partitions).select(
            F.lit(table.name).alias("table_name"),
            table.partition.alias("partition"),
            F.input_file_name().alias(label),
        )
        for table, partitions in rewritten.items()
        for label, snapshot in snapshots.items()
    )
    rows_per_file = row_locations.groupBy("table_name", "partition", *snapshots).count()
    return rows_per_file.groupBy("table_name", "partition").agg(
        *(F.count(label).alias(f"files_{label}") for label in snapshots),
        *(
            total(F.when(F.col(label).isNotNull(), F.col("count"))).alias(
                f"rows_{label}"
            )
            for label in snapshots
        ),
    )
