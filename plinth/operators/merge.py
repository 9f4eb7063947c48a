"""Inserts and updates, expressed as transformations of immutable tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.sources.schemas import Field, RuntimeDefault, Table


def get_default_value(field: Field, now: datetime) -> Column:
    """Return the default value of ``field``, resolving runtime defaults against ``now``."""
    value = {RuntimeDefault.NOW: now, RuntimeDefault.TODAY: now.date()}.get(
        field.default, field.default
    )
    return F.lit(value).cast(field.type)


def conform_to_schema(
    df: DataFrame, schema: StructType, table: Table | None, now: datetime
) -> DataFrame:
    """Return ``df`` with exactly the columns of ``schema``.

    Missing columns are filled with their defaults. Explicit nulls are preserved.
    """
    declared_fields = {field.name: field for field in table.fields} if table else {}
    missing_cols = set(schema.names) - set(df.columns)
    defaults = {
        field.name: get_default_value(
            declared_fields.get(field.name, Field(field.name, field.dataType)), now
        )
        for field in schema
        if field.name in missing_cols
    }
    return df.withColumns(defaults).to(schema.toNullable())


def with_added_columns(df: DataFrame, table: Table, *col_names: str) -> DataFrame:
    """Add each named column that is missing from ``df``, filled with its default value."""
    missing_fields = [table[name] for name in col_names if name not in df.columns]
    return df.select(
        "*", *(F.lit(f.default).cast(f.type).alias(f.name) for f in missing_fields)
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target`` updated from ``changes``, which must have at most one row per key.

    A null in ``changes`` leaves the existing value unchanged.
    """
    aliases = {name: f"_new_{name}" for name in changes.columns if name not in key_cols}
    joined = target.join(changes.withColumnsRenamed(aliases), list(key_cols), "left")
    return joined.withColumns(
        {
            name: F.coalesce(F.col(alias).cast(target.schema[name].dataType), name)
            for name, alias in aliases.items()
        }
    ).select(target.columns)
