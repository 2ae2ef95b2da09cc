"""Register warehouse tables for SQL access, as session-scoped temporary views or as tables in a shared catalog."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from tripflow.functions.expressions import literal, quoted
from tripflow.plans.warehouse import Layer, Warehouse
from tripflow.sources import files
from tripflow.sources.tables import DeclaredTable, IncompleteTableError, schema_to_ddl


def register_views(warehouse: Warehouse) -> None:
    """Register the current state of each table as a temporary view of the same name.

    Querying the view of a missing or partially written table raises a descriptive error.
    """
    spark = warehouse.spark
    for name, table in warehouse.tables(*Layer).items():
        if table.is_complete():
            df = table.read_partitioned()
        else:
            error_df = spark.range(1).filter(
                f"raise_error({literal(str(IncompleteTableError(table.path)))}) IS NULL"
            )
            schema = {**table.schema, **table.partitions}
            df = error_df.selectExpr(
                *(
                    f"CAST(NULL AS {data_type}) AS {quoted(column)}"
                    for column, data_type in schema.items()
                )
            )
        df.createOrReplaceTempView(name)


def publish(
    warehouse: Warehouse, prefix: str = "", replace_existing: bool = False
) -> None:
    """Register all tables in the session's catalog as external tables, such as ``gold.fact_yellow``.

    Each layer gets a namespace whose name starts with ``prefix``. Later jobs that modify the warehouse keep
    the entries in sync. Nothing is registered unless all tables are complete. An existing entry that points to
    another location raises an error, unless it is also external and ``replace_existing`` is set.
    """
    spark = warehouse.spark
    for table in warehouse.tables(*Layer).values():
        if not table.is_complete():
            raise IncompleteTableError(table.path)
    for layer in Layer:
        location = files.qualify_path(spark, f"{warehouse.root}/namespaces/{layer}")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(prefix + layer)} LOCATION {literal(location)}"
        )
    for name, table in _qualified_names(warehouse, prefix):
        if spark.catalog.tableExists(name) and not _points_to_table(spark, name, table):
            if not (
                replace_existing
                and spark.catalog.getTable(name).tableType == "EXTERNAL"
            ):
                raise ValueError(f"The catalog already has another table named {name}.")
            spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            f"PARTITIONED BY ({schema_to_ddl(table.partitions)})"
            if table.partitions
            else ""
        )
        location = literal(files.qualify_path(spark, table.path))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_to_ddl(table.schema)}) USING parquet {partition_clause} "
            f"LOCATION {location} TBLPROPERTIES ('tripflow.path' = {location})"
        )
    files.write_note(spark, _prefix_marker_path(warehouse), prefix)
    refresh_catalog_tables(warehouse)


def refresh_catalog_tables(warehouse: Warehouse) -> None:
    """Refresh the catalog's partition and file metadata for any published tables."""
    spark = warehouse.spark
    if (prefix := files.read_text_file(spark, _prefix_marker_path(warehouse))) is None:
        return
    for name, table in _qualified_names(warehouse, prefix):
        if spark.catalog.tableExists(name) and _points_to_table(spark, name, table):
            spark.sql(
                f"REPAIR TABLE {name} SYNC PARTITIONS"
                if table.partitions
                else f"REFRESH TABLE {name}"
            )


def _qualified_names(
    warehouse: Warehouse, prefix: str
) -> Iterator[tuple[str, DeclaredTable]]:
    for layer in Layer:
        for name, table in warehouse.tables(layer).items():
            yield f"{quoted(prefix + layer)}.{name}", table


def _points_to_table(spark: SparkSession, name: str, table: DeclaredTable) -> bool:
    return spark.sql(
        f"SHOW TBLPROPERTIES {name} ('tripflow.path')"
    ).first().value == files.qualify_path(spark, table.path)


def _prefix_marker_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/namespaces/_prefix"
