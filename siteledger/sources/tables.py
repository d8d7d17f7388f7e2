"""Table readers and writers. Each input table is a `<name>.parquet` file or directory under the data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siteledger.sources.csv_records import UTF_8, WINDOWS_1252
from siteledger.sources.extracts import is_csv, read_extract
from siteledger.sources.schemas import (
    PROGRAM_FIELDS,
    REGISTER_FIELDS,
    TABLE_SCHEMAS,
    require_columns,
)
from siteledger.sources.staging import staged
from siteledger.taxonomy import TYPE_CODE_COLUMNS, TYPE_CODES


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the declared schema of `table_name`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def read_type_codes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the type code lookup table from `path`, defaulting to the built-in codes."""
    if path:
        return read_table_at(spark, path, "type_codes")
    return spark.createDataFrame(
        pa.table(list(zip(*TYPE_CODES)), names=TYPE_CODE_COLUMNS)
    )


def read_register(
    spark: SparkSession, path: str, required_columns: tuple[str, ...] = REGISTER_FIELDS
) -> DataFrame:
    """Read the raw register from Parquet or UTF-8 CSV."""
    return read_raw(spark, path, required_columns, UTF_8)


def read_programs(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw program catalog from Parquet or Windows-1252 CSV."""
    return read_raw(spark, path, PROGRAM_FIELDS, WINDOWS_1252)


def read_raw(
    spark: SparkSession, path: str, required_columns: tuple[str, ...], encoding: str
) -> DataFrame:
    """Read a raw table and validate that it has `source_row` and `required_columns`. CSV is detected by extension."""
    df = (
        read_extract(spark, path, encoding, required_columns)
        if is_csv(spark, path)
        else spark.read.parquet(path)
    )
    require_columns(df, ("source_row", *required_columns), path)
    return df


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def write_table(
    frame: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite a Parquet table and read it back. A failed write leaves the existing table intact."""
    with staged(frame.sparkSession, path) as staging_path:
        frame.write.options(**options).parquet(
            staging_path, partitionBy=list(partition_by) or None
        )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
