"""Input table readers that validate columns and clean values on read."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.numbers import finite_or_null_sql
from holdfast.schema import TABLES, check_columns, to_ddl
from holdfast.sources.storage import exists


def _read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(f"input table {name} not found at {path}")
    df = spark.read.parquet(path)
    # An extra column in the export would change which rows are duplicates; in other tables it is harmless.
    check_columns(name, df.columns, TABLES[name], allow_extra=name != "subscribers")
    return df


def _clean_and_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    cleaned_sql = {
        name: finite_or_null_sql(name) if dtype == "double" else name
        for name, dtype in types.items()
    }
    return df.selectExpr(
        *(
            f"CAST({cleaned_sql[name]} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to its declared schema. NaN and infinite values become null."""
    return _clean_and_cast(_read_raw_table(spark, data_dir, name), TABLES[name])


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they land in its folder."""
    _read_raw_table(spark, data_dir, name)
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return _clean_and_cast(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), TABLES[name]
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or fitted parameters. Arrow makes it a local relation, avoiding Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
