"""Declared-spec checks of raw tables, reported as a violations table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sponsorlab.functions.timeparts import parse_datetime_or_date

STRING, NUMERIC, DATETIME = "string", "numeric", "datetime"

# Required columns and their type family, per table.
SPECS = {
    "reviews": {"review_id": STRING, "user_id": STRING, "business_id": STRING, "stars": NUMERIC, "date": DATETIME},
    "users": {"user_id": STRING, "member_since": DATETIME},
}


def _family_ok(dtype: T.DataType, family: str) -> bool:
    if family == STRING:
        return isinstance(dtype, T.StringType)
    if family == NUMERIC:
        return isinstance(dtype, T.NumericType)
    return isinstance(dtype, (T.StringType, T.TimestampType, T.TimestampNTZType, T.DateType))


def validate_table(df: DataFrame, table_name: str, spec: dict[str, str] | None = None) -> DataFrame:
    """Rows (table_name, column_name, check, violations): missing_column and
    wrong_type only when violated; null for every present required column;
    bad_date for every present date column. All counts come from one aggregate."""
    spec = spec or SPECS[table_name]
    spark = df.sparkSession
    fields = {f.name: f.dataType for f in df.schema.fields}
    fixed, aggs = [], []
    for col, family in spec.items():
        if col not in fields:
            fixed.append((table_name, col, "missing_column", 1))
            continue
        if not _family_ok(fields[col], family):
            fixed.append((table_name, col, "wrong_type", 1))
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"{col}::null"))
        if family == DATETIME:
            if isinstance(fields[col], T.StringType):
                bad = F.col(col).isNotNull() & parse_datetime_or_date(col).isNull()
                aggs.append(F.count_if(bad).alias(f"{col}::bad_date"))
            else:
                aggs.append(F.lit(0).cast("bigint").alias(f"{col}::bad_date"))
    schema = "table_name string, column_name string, check string, violations bigint"
    out = spark.createDataFrame(fixed, schema)
    if aggs:
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{a.split('::')[0]}', '{a.split('::')[1]}', `{a}`" for a in wide.columns)
        long = wide.selectExpr(f"stack({len(wide.columns)}, {stack}) as (column_name, check, violations)")
        out = out.unionByName(long.select(F.lit(table_name).alias("table_name"), "column_name", "check",
                                          F.col("violations").cast("bigint")))
    return out


def require_valid(violations: DataFrame) -> None:
    """Strict mode: raise when any count is positive (the table is a few rows)."""
    bad = [r for r in violations.collect() if r["violations"] > 0]
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']}:{r['check']}={r['violations']}" for r in bad)
        raise ValueError(f"validation failed: {detail}")
