"""Delimited exports: read with a header and a declared schema, null tokens to null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col

# Whole-field texts read as missing values in exported files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   null_tokens=NULL_TOKENS, multiline: bool = True) -> DataFrame:
    """Read every delimited file under ``path`` with a header, applying ``schema`` (no inference).

    Fields are read as text first so that a null token in a numeric column
    becomes null instead of failing the row; blanks around other text are
    kept. Values that do not fit the declared type become null.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("multiLine", multiline).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE")
           .schema(text_schema).csv(path))
    out = []
    for f in schema.fields:
        c = col(f.name)
        cleaned = F.when(~c.isin(*null_tokens), c)
        out.append((cleaned if isinstance(f.dataType, T.StringType) else cleaned.try_cast(f.dataType)).alias(f.name))
    return raw.select(*out)


def ingest_delimited(spark: SparkSession, path: str, schema: T.StructType | str, out_path: str,
                     **options) -> DataFrame:
    """Read delimited files with a declared schema and write them as a typed Parquet table at ``out_path``.

    The input files are only read; the typed table is written to a new
    location (the write fails rather than replace anything already there)
    and returned as read back from there.
    """
    read_delimited(spark, path, schema, **options).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


INTEGER_TEXT = r"^[+-]?\d{1,18}$"


def infer_types(df: DataFrame) -> DataFrame:
    """Re-type text columns whose non-null values all read as integers, decimals or dates.

    One aggregation counts, per column, the values that parse as each type;
    those per-column counts (one row) decide the schema, and the columns are
    cast in one projection. Columns with no values stay text.
    """
    from riskloom.functions.parsing import is_decimal_text, parse_date_text

    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return df
    aggs = []
    for i, c in enumerate(texts):
        v = col(c)
        aggs += [F.count(v).alias(f"n{i}"), F.count_if(v.rlike(INTEGER_TEXT)).alias(f"i{i}"),
                 F.count_if(is_decimal_text(v, trim=False)).alias(f"d{i}"),
                 F.count_if(parse_date_text(v).isNotNull()).alias(f"t{i}")]
    counts = df.agg(*aggs).first()
    casts = {}
    for i, c in enumerate(texts):
        n = counts[f"n{i}"]
        if not n:
            continue
        if counts[f"i{i}"] == n:
            casts[c] = col(c).cast("bigint")
        elif counts[f"d{i}"] == n:
            casts[c] = col(c).cast("double")
        elif counts[f"t{i}"] == n:
            casts[c] = parse_date_text(col(c))
    return df.withColumns(casts) if casts else df


def read_delimited_inferred(spark: SparkSession, path: str, sep: str = ",", null_tokens=NULL_TOKENS,
                            limit: int | None = None) -> DataFrame:
    """Read delimited files with a header, null tokens to null, then infer column types from the values.

    ``limit`` reads only the first rows (a preview), as the types are then
    inferred from those rows alone.
    """
    header = spark.read.option("header", True).option("sep", sep).option("multiLine", True).csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header.columns])
    df = read_delimited(spark, path, schema, sep=sep, null_tokens=null_tokens)
    if limit is not None:
        df = df.limit(limit)
    return infer_types(df)
