"""Reading sources: previews, landing registration, remote tables, and nested-record flattening.

Files, remote tables and document collections are all read as DataFrames; what differs is how a
source is located and how its records are shaped. Every value that enters staging is text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Rows a preview shows by default.
PREVIEW_ROWS = 20
# Rows fetched per round trip from a remote database.
FETCH_ROWS = 50_000


def as_text(c: Column) -> Column:
    """Text of a typed value as an extract writes it: NULL → '', booleans true/false, decimals with
    their scale, dates yyyy-MM-dd."""
    return F.coalesce(c.cast("string"), F.lit(""))


def preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a source (a sampling operator: no order is implied)."""
    return df.limit(n)


def peek(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows with every cell rendered as text, NULL as ''."""
    return df.limit(n).select(*[as_text(F.col(f"`{c}`")).alias(c) for c in df.columns])


def text_schema(names: Sequence[str]) -> StructType:
    """All-text schema for reading a delimited file with a known header (no type inference)."""
    return StructType([StructField(n, StringType(), True) for n in names])


def read_delimited(spark: SparkSession, paths: str | list[str], names: Sequence[str], sep: str = ",", multiline: bool = False) -> DataFrame:
    """Delimited files as text columns, header row skipped, quoted fields honoured.

    Short rows are padded with NULL and long rows lose their extra fields; the raw line of a
    malformed row is kept in ``_corrupt``. ``multiline`` allows quoted line breaks but makes each
    file one task, so it is off unless a table needs it.
    """
    schema = text_schema(list(names) + ["_corrupt"])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
        .csv(paths)
    )


def register_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """File-control rows for landed files found under a glob: path, size, modification time and
    format from the name, status PENDING. File contents are not read."""
    meta = spark.read.format("binaryFile").load(path_glob).select("path", "length", "modificationTime")
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    fmt = (
        F.when(ext == "csv", F.lit("CSV"))
        .when(ext.isin("json", "jsonl"), F.lit("JSON"))
        .when(ext == "xml", F.lit("XML"))
        .otherwise(F.lit("TXT"))
    )
    return meta.select(
        F.regexp_extract("path", r"([^/]+)\.[^./]+$", 1).alias("file_id"),
        F.col("path").alias("file_path"),
        fmt.alias("file_format"),
        F.col("modificationTime").alias("landing_timestamp"),
        F.lit("PENDING").alias("processing_status"),
        F.col("length").alias("file_size_bytes"),
    )


def read_remote(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    partition_column: str | None = None,
    lower=None,
    upper=None,
    partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """A remote database table through JDBC, only the named columns.

    Filters applied to the result are pushed to the remote database; with a numeric or date
    ``partition_column`` and its bounds the read is split into ``partitions`` parallel queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", FETCH_ROWS)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", partitions)
        )
    return reader.load().select(*columns)


def flatten(df: DataFrame, sep: str = "_", explode_arrays: bool = True) -> DataFrame:
    """Flatten nested records until no struct remains: ``a.b`` becomes column ``a_b``; arrays
    become one row per element (one row with NULL when empty or NULL)."""
    while True:
        fields = df.schema.fields
        structs = [f for f in fields if isinstance(f.dataType, StructType)]
        arrays = [f for f in fields if isinstance(f.dataType, ArrayType)] if explode_arrays else []
        if not structs and not arrays:
            return df
        if structs:
            cols = []
            for f in fields:
                if isinstance(f.dataType, StructType):
                    cols += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}{sep}{c.name}") for c in f.dataType.fields]
                else:
                    cols.append(F.col(f"`{f.name}`"))
            df = df.select(*cols)
            continue
        first = arrays[0].name
        df = df.select(*[F.explode_outer(f"`{c}`").alias(c) if c == first else F.col(f"`{c}`") for c in df.columns])


def flatten_documents(spark: SparkSession, lines: DataFrame, column: str = "line", schema: StructType | None = None) -> DataFrame:
    """Line-delimited JSON documents (one per row of ``column``) flattened to text columns.

    With no ``schema`` the document shape is inferred from the lines themselves by Spark.
    """
    if schema is None:
        schema = spark.read.json(lines.select(column).rdd.map(lambda r: r[0])).schema
    parsed = lines.select(F.from_json(F.col(column), schema).alias("_d")).select("_d.*")
    flat = flatten(parsed)
    return flat.select(*[as_text(F.col(f"`{c}`")).alias(c) for c in flat.columns])
