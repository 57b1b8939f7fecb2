"""Read text tables by name and validate their schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtally.schemas import SchemaError
from viewtally.sources.inputs import read_file_schemas

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, selecting and casting to its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    schema = StructType.fromDDL(_SCHEMAS[table_name])
    return df.select(*[df[field.name].cast(field.dataType) for field in schema])


def validate_text_file_schemas(
    spark: SparkSession, data_dir: str, table_name: str
) -> None:
    """Raise ``SchemaError`` if any file is missing a column, which would otherwise read as nulls."""
    expected_cols = StructType.fromDDL(_SCHEMAS[table_name]).names
    for file, file_schema in read_file_schemas(
        spark, f"{data_dir}/{table_name}.parquet"
    ).items():
        if missing := sorted(
            set(expected_cols) - {column.lower() for column in file_schema.names}
        ):
            raise SchemaError(f"{table_name} in {file} lacks {', '.join(missing)}")
