"""Schema enforcement that preserves non-conforming values in rescued data columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tripflow.functions.expressions import literal, quoted
from tripflow.functions.times import from_utc_ntz

RESCUE_COLUMNS = {"rescued_fields": "string", "_rescued_data": "string"}

# Spark has no nanosecond timestamp type, so such columns are read as this struct.
NANOSECOND_TIME = "struct<epoch_nanos:bigint>"

_WHOLE_NUMBER_TEXT = r"\A *[+-]?[0-9]+ *\z"
_BIGINT_UPPER_BOUND = f"{2**63}D"
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def rescue_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Conform ``df`` to exactly the columns and types of ``schema``, and append the two rescue columns.

    Names match case-insensitively, and missing columns are null. A value of another type is cast if the
    cast is lossless. Otherwise it becomes null and is rescued, as is every value of an undeclared
    column. ``rescued_fields`` lists the row's rescued columns; ``_rescued_data`` is a JSON object of
    their original values. Both are null when the whole row conforms.
    """
    # Source column names are untrusted input, so expressions refer to columns by positional aliases instead.
    source_fields = {
        field.name.lower(): (f"_{index}", field)
        for index, field in enumerate(df.schema)
    }
    output_exprs, rescue_candidates = {}, {}
    for name, target_type in schema.items():
        column, field = source_fields.pop(name.lower(), (None, None))
        if field is None:
            output_exprs[name] = f"CAST(NULL AS {target_type})"
        elif field.dataType.simpleString() == target_type:
            output_exprs[name] = column
        else:
            output_exprs[name] = _cast_lossless(column, field.dataType, target_type)
            rescue_candidates[name] = (
                f"CASE WHEN {output_exprs[name]} IS NULL THEN {column} END"
            )
    rescue_candidates |= {
        field.name: column for column, field in source_fields.values()
    }
    output_exprs |= _build_rescue_expressions(dict(sorted(rescue_candidates.items())))
    aliased_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return aliased_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
    )


def _cast_lossless(expr: str, source_type: DataType, target_type: str) -> str:
    """Return SQL that casts ``expr`` to ``target_type``, or yields null if the cast is lossy or unsupported."""
    if target_type == "timestamp" and isinstance(source_type, TimestampNTZType):
        return from_utc_ntz(expr)
    if target_type == "timestamp" and source_type.simpleString() == NANOSECOND_TIME:
        return f"CASE WHEN {expr}.epoch_nanos % 1000 = 0 THEN timestamp_micros({expr}.epoch_nanos DIV 1000) END"
    if target_type in ("int", "bigint", "double"):
        if isinstance(source_type, StringType):
            bigint_expr = f"CASE WHEN {expr} RLIKE {literal(_WHOLE_NUMBER_TEXT)} THEN try_cast({expr} AS BIGINT) END"
            return _cast_lossless(bigint_expr, LongType(), target_type)
        if isinstance(source_type, NumericType):
            cast_expr = f"try_cast({expr} AS {target_type})"
            is_lossless = (
                f"try_cast({cast_expr} AS {source_type.simpleString()}) = {expr}"
            )
            # Floating-point 2^63 round-trips through the maximum bigint even though it is larger by one.
            if target_type == "bigint" and isinstance(
                source_type, (DoubleType, FloatType)
            ):
                is_lossless += f" AND {expr} < {_BIGINT_UPPER_BOUND}"
            if target_type == "double" and isinstance(source_type, LongType):
                is_lossless += f" AND {cast_expr} < {_BIGINT_UPPER_BOUND}"
            return f"CASE WHEN {is_lossless} THEN {cast_expr} END"
    return f"CAST(NULL AS {target_type})"


def _build_rescue_expressions(candidates: Mapping[str, str]) -> dict[str, str]:
    """Build the two rescue columns from ``candidates``, whose expressions give the original value, or null if it conformed."""
    if not candidates:
        return {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in RESCUE_COLUMNS.items()
        }
    any_rescued = " OR ".join(f"{expr} IS NOT NULL" for expr in candidates.values())
    names = ", ".join(
        f"CASE WHEN {expr} IS NOT NULL THEN {literal(name)} END"
        for name, expr in candidates.items()
    )
    fields = ", ".join(f"{literal(name)}, {expr}" for name, expr in candidates.items())
    options = ", ".join(
        f"'{option}', '{value}'" for option, value in _JSON_OPTIONS.items()
    )
    return {
        "rescued_fields": f"CASE WHEN {any_rescued} THEN concat_ws(',', {names}) END",
        "_rescued_data": f"CASE WHEN {any_rescued} THEN to_json(named_struct({fields}), map({options})) END",
    }
