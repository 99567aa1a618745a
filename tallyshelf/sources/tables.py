"""The shop's Parquet source tables. Each table's first column is unique and defines input order."""

from pyspark.sql import DataFrame, SparkSession

TEXT_FILES_SCHEMA = "file_id BIGINT, file_name STRING, content STRING"
BINARY_FILES_SCHEMA = "file_id BIGINT, file_name STRING, content BINARY"

TABLE_SCHEMAS = {
    "books": (
        "id BIGINT, title STRING, author STRING, genre STRING, pages BIGINT, "
        "published_year BIGINT, isbn STRING, rating DOUBLE, views BIGINT"
    ),
    "book_sales": "id BIGINT, title STRING, price DOUBLE, place STRING, date STRING",
    "songs": (
        "id BIGINT, artist STRING, song STRING, duration_ms BIGINT, year BIGINT, tempo DOUBLE, "
        "genre STRING, instrumentalness DOUBLE, explicit BOOLEAN, loudness DOUBLE"
    ),
    "products": (
        "id BIGINT, name STRING, price DOUBLE, quantity BIGINT, category STRING, "
        "from_city STRING, is_available BOOLEAN, views BIGINT"
    ),
    "product_updates": (
        "seq BIGINT, name STRING, method STRING, param_num DOUBLE, param_text STRING"
    ),
    "book_files": BINARY_FILES_SCHEMA,
    "sale_files": TEXT_FILES_SCHEMA,
    "song_text_files": TEXT_FILES_SCHEMA,
    "song_pack_files": BINARY_FILES_SCHEMA,
    "product_files": TEXT_FILES_SCHEMA,
    "update_files": BINARY_FILES_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
