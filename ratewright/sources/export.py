"""Export result tables as plain CSV or Parquet for use outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

FORMATS = ("csv", "parquet")

# Standard CSV quoting. Spark's defaults would trim spaces and treat backslashes as escapes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_results(df: DataFrame, folder: str, file_format: str = "csv") -> None:
    """Write ``df`` to ``folder``, which must not exist yet. In CSV, nested columns are serialized as JSON."""
    if file_format not in FORMATS:
        raise ValueError(
            f"The format must be one of {', '.join(FORMATS)}, not {file_format}"
        )
    if file_format == "parquet":
        df.write.parquet(folder)
    else:
        serialized_df = df.withColumns(
            {
                field.name: F.to_json(field.name)
                for field in _get_nested_fields(df.schema)
            }
        )
        serialized_df.write.options(**CSV_OPTIONS).csv(folder)


def read_results(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read the output of ``write_results``, keeping empty strings distinct from nulls."""
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(folder)
    nested_fields = _get_nested_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    # An unquoted empty field is always null. A custom nullValue stops "" from being read as null too.
    df = (
        spark.read.schema(csv_schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue="\0")
        .csv(folder)
    )
    return df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]
