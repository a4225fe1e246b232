"""Register warehouse tables in the session catalog so that they can be queried by name in SQL.

They are registered as external tables over the warehouse directories, so no data is copied and queries see current rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Column as CatalogColumn

from payoutlake.layers.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from payoutlake.sources.folder import Folder
from payoutlake.sources.table import SYMBOL_RANGE_COLUMN, Table
from payoutlake.sources.warehouse import GOLD_LOADED_AT, SILVER_LOADED_AT, Warehouse

# Table property that identifies tables published by this module and is used to detect location or schema changes.
_DEFINITION_PROPERTY = "payoutlake.definition"


def publish(warehouse: Warehouse, schema: str) -> None:
    """Create or update a catalog entry in `schema` for each of the five warehouse tables that exists.

    This is the only place partitions and columns are synced to the catalog, so call it after any job that may add them.
    """
    warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
    for table_name, description in TABLE_DESCRIPTIONS.items():
        if (table := warehouse.table(table_name)).exists():
            _register_table(
                table,
                _quote_identifier(f"{schema}.{table_name}"),
                description,
                COLUMN_DESCRIPTIONS,
            )


def build_data_dictionary(spark: SparkSession, schema: str) -> DataFrame:
    """Return catalog metadata and row, null and distinct counts for each column of the five published tables."""

    def profile_table(table_name: str) -> Iterator[DataFrame]:
        qualified_name = _quote_identifier(f"{schema}.{table_name}")
        columns = [
            column
            for column in spark.catalog.listColumns(qualified_name)
            if column.name != SYMBOL_RANGE_COLUMN
        ]
        for dtype in dict.fromkeys(column.dataType for column in columns):
            yield _build_dictionary_entries(
                table_name,
                spark.table(qualified_name),
                [column for column in columns if column.dataType == dtype],
            )

    return reduce(
        DataFrame.unionByName,
        (entries for name in TABLE_DESCRIPTIONS for entries in profile_table(name)),
    )


def _build_dictionary_entries(
    table_name: str, df: DataFrame, columns: Sequence[CatalogColumn]
) -> DataFrame:
    """Build data dictionary entries for `columns`, which must share a data type.

    Values are unpivoted into one column because multiple distinct aggregates would expand each value into a full row.
    """
    column_metadata = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType).alias("data_type"),
            F.lit(column.isPartition).alias("is_partition"),
            F.lit(column.description).cast("string").alias("description"),
        )
        for column in columns
    )
    unpivoted = df.select(
        F.posexplode(F.array(*(column.name for column in columns))).alias(
            "position", "value"
        )
    )
    value_counts = unpivoted.groupBy("position", "value").count()
    stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    # A global aggregation returns one row even for an empty table.
    by_position = stats.agg(
        F.map_from_entries(F.collect_list(F.struct("position", F.struct("*")))).alias(
            "counts"
        )
    )
    entries = by_position.select(
        "counts", F.posexplode(F.array(*column_metadata)).alias("position", "facts")
    )
    column_stats = F.try_element_at("counts", F.col("position"))
    is_load_timestamp = F.col("facts.column_name").isin(
        SILVER_LOADED_AT, GOLD_LOADED_AT
    )
    return entries.select(
        "facts.*",
        *(
            F.zeroifnull(column_stats[metric]).alias(metric)
            for metric in ("row_count", "null_count")
        ),
        F.when(~is_load_timestamp, F.zeroifnull(column_stats["distinct_count"])).alias(
            "distinct_count"
        ),
    )


def _register_table(
    table: Table, name: str, description: str, comments: Mapping[str, str]
) -> None:
    spark = table.spark
    columns = dict(table.read().dtypes) | (
        {SYMBOL_RANGE_COLUMN: "int"} if table.symbol_ranges else {}
    )
    definition = _quote_string_literal(f"{table.path} {columns}")
    if spark.catalog.tableExists(name):
        existing_definition = dict(
            spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        ).get(_DEFINITION_PROPERTY)
        if existing_definition is None:
            raise FileExistsError(
                f"the catalog already has a table {name} that wasn't published from a warehouse"
            )
        if _quote_string_literal(existing_definition) != definition:
            # Dropping an external table removes only its catalog entry, not its data files.
            spark.sql(f"DROP TABLE {name}")
    columns_ddl = ", ".join(
        f"{_quote_identifier(column)} {dtype} COMMENT {_quote_string_literal(comments.get(column, ''))}"
        for column, dtype in columns.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(table.layout)}) "
        f"LOCATION {_quote_string_literal(Folder(spark, table.path).qualified())} COMMENT {_quote_string_literal(description)} "
        f"TBLPROPERTIES ({_quote_string_literal(_DEFINITION_PROPERTY)} = {definition})"
    )
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def _quote_identifier(identifier: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in identifier.split(".")
    )


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
