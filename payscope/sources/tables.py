"""Scans and sinks of the valuation jobs.

Raw feeds are Parquet files (or folders) named after the table inside a base
folder. Stage tables are written whole with overwrite semantics; a CSV copy is
written beside the Parquet one for spreadsheet users, with nested columns
turned into JSON text because CSV cannot hold them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.sources.schemas import COLUMN_ALIASES, RAW_SCHEMAS, REQUIRED_COLUMNS

#: Texts in CSV files that stand for a missing value.
MISSING_TEXTS = ("NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
                 "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
#: Texts may hold line breaks, so a CSV file can only be read by one task, whole.
CSV_ROWS_PER_FILE = 100_000


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``<base>/<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema, or any other table as stored.

    A feed that lacks a required column is an error. A column that the feed
    has under another known name is read from there."""
    path = table_path(base_dir, name)
    stored = spark.read.parquet(path)
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return stored
    known_as = {column: next((a for a in aliases if a in stored.columns), None)
                for column, aliases in COLUMN_ALIASES.get(name, {}).items() if column not in stored.columns}
    known_as = {column: alias for column, alias in known_as.items() if alias}
    require_columns([*stored.columns, *known_as], REQUIRED_COLUMNS[name], name)
    if not known_as:
        return spark.read.schema(schema).parquet(path)
    extra = [T.StructField(alias, schema[column].dataType) for column, alias in known_as.items()
             if alias not in schema.names]
    df = spark.read.schema(T.StructType([*schema.fields, *extra])).parquet(path)
    return df.withColumns({column: F.col(alias) for column, alias in known_as.items()}).select(schema.names)


def feeds_version(spark: SparkSession, base_dir: str, names: Sequence[str] = tuple(RAW_SCHEMAS)) -> str:
    """Changes whenever a file of the feeds is added, removed or rewritten, at
    any depth. Spark lists the files; their contents are not read."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, n)) for n in names]
    paths = [p.toString() for p in folders if p.getFileSystem(conf).exists(p)]
    if not paths:
        return "none"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, total = files.agg(F.count("path"), digest).first()
    return f"{n}-{int(total or 0) % (1 << 64):016x}"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             required: Sequence[str] = ()) -> DataFrame:
    """Read a CSV with a header, such as ``write_csv`` stores, as a typed table.

    Text comes back exactly as it was, line breaks and surrounding white space
    included; only empty text and the texts in ``MISSING_TEXTS`` are null.
    Columns are found by their name in the header. With a ``schema`` they get its
    types: nested ones are read from JSON, and NaN in a number column is null. A
    column of the schema that the file lacks is null, unless it is ``required``.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("lineSep", "\n").option("enforceSchema", False))
    names = reader.csv(path).columns
    require_columns(names, required, path)
    text = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names])).csv(path)
    text = text.select(*[F.when(~F.col(f"`{name}`").isin("", *MISSING_TEXTS), F.col(f"`{name}`")).alias(name) for name in names])
    if schema is None:
        return text
    return text.select(*[(_typed(F.col(f"`{f.name}`"), f.dataType) if f.name in names else F.lit(None).cast(f.dataType)).alias(f.name)
                         for f in schema.fields])


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(text, kind)
    return text.cast(kind)


def require_columns(present: Sequence[str], columns: Sequence[str], table: str) -> None:
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required columns {missing}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a stage table."""
    df.write.mode("overwrite").parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn array, map and struct columns into JSON text so CSV can hold them."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[
        F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV copy with a header; texts keep their white space and times their microseconds.
    No file has more than ``CSV_ROWS_PER_FILE`` rows, so that many tasks can read the copy."""
    (csv_ready(df).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def land_contract_feed(spark: SparkSession, sources: Sequence[str], out_dir: str | None = None,
                       schema: T.StructType = RAW_SCHEMAS["contracts_raw"]) -> DataFrame:
    """Land the first source that loads as the raw contract table.

    Each source is a Parquet path read with the declared schema; a source that
    is missing, lacks a required column or breaks before it is landed whole is
    skipped. The landed rows are exactly the source rows (no parsing, cleaning
    or deduplication). When ``out_dir`` is given the landed copy is written
    there as CSV (with the nested cap schedule as JSON text) and as Parquet,
    both overwriting. Raises when no source loads.
    """
    errors = []
    for src in sources:
        try:
            require_columns(spark.read.parquet(src).columns, REQUIRED_COLUMNS["contracts_raw"], src)
            df = spark.read.schema(schema).parquet(src)
            if out_dir is None:
                df.limit(1).collect()
                return df
            write_csv(df, os.path.join(out_dir, "contracts_raw.csv"))
            write_parquet(df, os.path.join(out_dir, "contracts_raw.parquet"))
            return spark.read.schema(schema).parquet(os.path.join(out_dir, "contracts_raw.parquet"))
        except Exception as exc:  # a failed source falls through to the next one
            errors.append(f"{src}: {type(exc).__name__}: {exc}")
    raise RuntimeError("no contract source could be loaded: " + "; ".join(errors))
