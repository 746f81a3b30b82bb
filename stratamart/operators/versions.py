"""Operators for tables that hold multiple versions of an entity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.operators.ordering import SortOrder
from stratamart.operators.salting import row_hash

_NUM_SALTS = 1024


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null."""
    return df.filter(F.isnotnull(key))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``.

    Spark reduces each input partition to one row per key before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_validity_end(
    df: DataFrame,
    entity_key: Column,
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the entity's next version starts, or null if there is none or it has no start.

    Versions are ordered by ``start_col`` and then ``tiebreakers``, nulls first. A single window per entity would send
    all versions of a hot entity to one task. Instead, a salted window first resolves versions superseded on their own
    start date. Only the rest, at most one per date and salt, then share the entity's window partition.
    """
    order_by = [start_col, *tiebreakers]
    salt = F.pmod(row_hash(df.select(*order_by)), F.lit(_NUM_SALTS))
    same_day_window = Window.partitionBy("_entity", "_day", "_salt").orderBy(*order_by)
    unresolved_window = Window.partitionBy("_entity", "_settled_in").orderBy(*order_by)
    next_start_date = F.when(
        F.isnull("_settled_in"), F.lead("_day").over(unresolved_window)
    ).otherwise(F.col("_day"))
    return (
        df.withColumns(
            {"_entity": entity_key, "_day": F.to_date(start_col), "_salt": salt}
        )
        .withColumn(
            "_settled_in",
            F.when(
                F.isnotnull(F.lead("_salt").over(same_day_window)),
                F.xxhash64("_day", "_salt"),
            ),
        )
        .withColumn(end_col, F.date_sub(next_start_date, 1))
        .drop("_entity", "_day", "_salt", "_settled_in")
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose validity end date is null."""
    return df.filter(F.isnull(end_col))


def diff_column_values(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key and column of ``new_df`` that differs from ``old_df``, with both values as strings.

    Both inputs must be unique on ``key``. ``change_type`` is ``added`` if ``old_df`` lacks the key, else ``changed``.
    """
    value_cols = [name for name in new_df.columns if name != key]
    before_df = old_df.select(key, F.struct(*value_cols).alias("old"))
    after_df = new_df.select(key, F.struct(*value_cols).alias("new"))
    stack_args = ", ".join(
        f"'{name}', string(old.`{name}`), string(new.`{name}`)" for name in value_cols
    )
    return (
        after_df.join(before_df, key, "left")
        .filter("NOT old <=> new")
        .selectExpr(
            key,
            "if(old IS NULL, 'added', 'changed') AS change_type",
            f"stack({len(value_cols)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )
