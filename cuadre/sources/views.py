"""SQL views that look up a table's current release each time they are read.

Such a view scans all versions of the table, but skips the folders that the highest release does not
list. Its text never has to change with the rows. So the one file that publishes a release also
switches all the views, and no stop can leave one behind.

A metastore keeps views for later sessions. Without one, a small note in ``spark.sql.warehouse.dir``
says which folder each database shows, and a new session declares the views again.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cuadre.sources.folders import Folder
from cuadre.sources.layout import (
    PART,
    RELEASES,
    VERSION,
    schema_folder,
    release_file_name,
)


def build_database_ddl(database: str, root: Folder) -> str:
    """Build the DDL that creates a database if it does not exist."""
    location = sql_string_literal(f"{root.uri}/_database")
    return f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}"


def build_view_ddl(
    database: str, table: str, schema: StructType, root: Folder, min_release: int
) -> str:
    """Build the DDL for a table's view, valid for all releases from ``min_release`` onward.

    Releases are listed before data files, so the resolved release's files are always visible.
    If the table is published with a different schema, the view fails until it is recreated.
    """
    schema_hash = schema_folder(schema)
    manifest_schema = sql_string_literal(
        f"folders struct<{quoted(table)}: map<string, array<string>>>"
    )
    error_message = sql_string_literal(
        f"the columns of {table} have changed; declare its view again"
    )
    return f"""CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table)} AS
WITH latest AS (
    SELECT from_json(max_by(value, _metadata.file_name), {manifest_schema}) AS contents
    FROM text.{quoted(f"{root.uri}/{RELEASES}")}
    WHERE _metadata.file_name >= '{release_file_name(min_release)}'
), published AS (
    SELECT transform(flatten(map_values(contents.folders.{quoted(table)})),
        folder -> if(startswith(folder, '{schema_hash}/'), folder, raise_error({error_message}))) AS folders
    FROM latest
)
SELECT {", ".join(map(quoted, schema.names))}
FROM parquet.{quoted(f"{root.uri}/{table}/{schema_hash}")}
WHERE array_contains((SELECT folders FROM published),
    concat('{schema_hash}/{VERSION}=', {VERSION}, '/{PART}=', {PART}))"""


def is_view_current(
    database: str, table: str, schema: StructType, root: Folder
) -> bool:
    """Return whether the catalog has a view of the table with this schema, without file listing."""
    view_name = f"{quoted(database)}.{quoted(table)}"
    if not root.spark.catalog.tableExists(view_name):
        return False
    (ddl,) = root.spark.sql(f"SHOW CREATE TABLE {view_name}").first()
    return quoted(f"{root.uri}/{table}/{schema_folder(schema)}") in ddl


def register_database(database: str, root: Folder) -> None:
    """Register a database's root folder for later sessions that share the SQL warehouse."""
    entries_folder = _registry_folder(root.spark) / database
    if _read_latest_entry(entries_folder) != root.uri:
        entries_folder.create_text(
            str(len(_list_entry_numbers(entries_folder))), root.uri
        )


def get_registered_databases(spark: SparkSession) -> dict[str, str]:
    """Return the most recently registered root folder for each database."""
    registry = _registry_folder(spark)
    roots = {
        database: _read_latest_entry(registry / database)
        for database in registry.names()
    }
    return {database: root for database, root in roots.items() if root}


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _registry_folder(spark: SparkSession) -> Folder:
    return (
        Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / "_cuadre_databases"
    )


def _list_entry_numbers(entries_folder: Folder) -> list[int]:
    return [int(name) for name in entries_folder.names() if name.isdigit()]


def _read_latest_entry(entries_folder: Folder) -> str | None:
    entry_numbers = _list_entry_numbers(entries_folder)
    return entries_folder.read_text(str(max(entry_numbers))) if entry_numbers else None
