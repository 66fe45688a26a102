"""Read and write the datasets in a job's output folder."""

import json
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.sources.storage import exists, unique_folder_path

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingOutputError(RuntimeError):
    """Raised when a job finishes without writing all of its required outputs."""


class OutputFolder:
    """Named Parquet, CSV and JSON datasets under one root path. Writing to an existing name overwrites it."""

    def __init__(self, spark: SparkSession, root: str | None, job: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else unique_folder_path(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name), name)

    def has(self, name: str) -> bool:
        """Return whether the dataset has a ``_SUCCESS`` marker, so partial output from an aborted run is ignored."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def require(self, names: Iterable[str]) -> None:
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingOutputError(f"outputs missing from {self.root}: {missing}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header. Array columns are serialized as JSON strings."""
        json_cols = {
            column: F.to_json(column)
            for column, dtype in df.dtypes
            if dtype.startswith("array")
        }
        df.withColumns(json_cols).write.mode("overwrite").options(**CSV_DIALECT).csv(
            self.path(name)
        )

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Write reports concurrently, one CSV file each. Use only for tables whose size does not grow with the data."""
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    self.write_csv,
                    reports,
                    [report.coalesce(1) for report in reports.values()],
                )
            )

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write one JSON object per row."""
        df.write.mode("overwrite").option("ignoreNullFields", False).json(
            self.path(name)
        )

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Write settings or a report as a single JSON object."""
        json_text = F.lit(json.dumps(document))
        df = self.spark.range(1, numPartitions=1).select(
            F.from_json(json_text, F.schema_of_json(json_text)).alias("document")
        )
        self.write_json(name, df.select("document.*"))

    def read_document(self, name: str) -> dict[str, Any]:
        return json.loads(self.spark.read.text(self.path(name)).first().value)
