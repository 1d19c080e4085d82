"""Document collections read into a fixed schema, with a reject output for misfits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def fit_schema(raw: DataFrame, schema: StructType, key: str) -> tuple[DataFrame, DataFrame]:
    """Cast every field of ``raw`` to ``schema``; split rows into (accepted, rejected).

    A row is rejected when a non-null value cannot take its field's type unchanged (3.7 is no
    whole number), or when ``key`` is null. Missing fields are null. Rejected rows keep the key
    as text, a ``reason`` and the whole row as JSON (``raw``).
    """
    present = set(raw.columns)
    typed, problems = [], []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            held = raw.schema[field.name].dataType
            fits = cast.isNotNull()
            if isinstance(held, NumericType) and isinstance(field.dataType, NumericType):
                fits = F.coalesce(cast.try_cast(held) == src, F.lit(False))
            problems.append(F.when(src.isNotNull() & ~fits,
                                   F.lit(f"{field.name} does not fit {field.dataType.simpleString()}")))
        else:
            cast = F.lit(None).cast(field.dataType)
        typed.append(cast.alias(field.name))
    key_raw = F.col(key).cast("string") if key in present else F.lit(None).cast("string")
    problems.insert(0, F.when(key_raw.isNull(), F.lit(f"{key} is missing")))
    reasons = F.filter(F.array(*problems), lambda x: x.isNotNull())
    checked = raw.select(*typed, key_raw.alias("_key_text"), reasons.alias("_reasons"),
                         F.to_json(F.struct(*raw.columns)).alias("raw"))
    ok = F.size("_reasons") == 0
    accepted = checked.where(ok).select(*[f.name for f in schema.fields])
    rejected = checked.where(~ok).select(F.col("_key_text").alias(key),
                                         F.array_join("_reasons", "; ").alias("reason"), "raw")
    return accepted, rejected


def read_collection(spark: SparkSession, path: str, schema: StructType, key: str,
                    fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Scan a stored collection (Parquet, or JSON lines read as text values) into ``schema``."""
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.option("primitivesAsString", "true")
    return fit_schema(reader.load(path), schema, key)
