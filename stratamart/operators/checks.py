"""Building blocks for data-quality checks. Each pre-aggregates row counts per value before comparing or joining."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import match_key
from stratamart.operators.joins import union_with_label, lookup_join
from stratamart.sources.scratch import create_literal_df

KeyColumn = tuple[DataFrame, str]


def find_duplicate_keys(df: DataFrame, key: str, flag_null: bool = False) -> DataFrame:
    """Return duplicate ``key`` values with their ``duplicate_count``. With ``flag_null``, also report any null key."""
    key_counts = df.groupBy(key).agg(F.expr("count(*) AS duplicate_count"))
    return key_counts.filter(
        f"duplicate_count > 1 OR `{key}` IS NULL"
        if flag_null
        else "duplicate_count > 1"
    )


def count_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the total (``line_count``) and distinct (``variant_count``) rows of each duplicate key with no nulls.

    Most keys are unique, so key hashes are counted first and only candidate duplicates are shuffled as full rows.
    """
    hashed = df.dropna(subset=list(keys)).withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    variants = (
        lookup_join(hashed, duplicate_hashes, "_hash", "semi")
        .groupBy(*df.columns)
        .count()
    )
    key_counts = variants.groupBy(*keys).agg(
        F.expr("sum(count) AS line_count"), F.expr("count(*) AS variant_count")
    )
    return key_counts.filter("line_count > 1")


def count_by_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct combination of string values, including nulls.

    Values that differ only in case or trailing spaces are grouped under their lexicographically smallest variant.
    """
    # min() on strings forces a sort-based aggregation, so apply it to the few distinct variants instead of all rows.
    groups = (
        df.groupBy(*columns).count().groupBy(*(match_key(name) for name in columns))
    )
    canonical_values = (F.min(name).alias(name) for name in columns)
    return groups.agg(*canonical_values, F.expr("sum(count) AS row_count")).select(
        *columns, "row_count"
    )


def is_allowed_value(column: str, allowed: Collection[str]) -> Column:
    """Check whether a string column is in ``allowed``, ignoring case and trailing spaces. Nulls evaluate to false."""
    return F.coalesce(
        match_key(column).isin(sorted(value.upper() for value in allowed)), F.lit(False)
    )


def check_value_domain(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    """Return :func:`count_by_values` for a column, with an ``is_allowed`` flag for values in the domain."""
    return count_by_values(df, [column]).withColumn(
        "is_allowed", is_allowed_value(column, allowed)
    )


def count_keys_by_table(**tables: KeyColumn) -> DataFrame:
    """Return one row per non-null string ``key`` across the tables, with a row-count column for each table.

    The tables are unioned rather than joined, so hot keys are aggregated map-side.
    """
    keys = {
        table: df.select(match_key(column).alias("key"))
        for table, (df, column) in tables.items()
    }
    counts = (F.expr(f"count_if(side = '{table}') AS {table}") for table in tables)
    return (
        union_with_label("side", keys)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(*counts)
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact row, null, distinct and most-frequent-value counts, and its string length range.

    Each table is scanned once, and all tables share one shuffle.
    """
    columns = [
        (table, name, sql_type)
        for table, df in tables.items()
        for name, sql_type in df.dtypes
    ]
    spark = next(iter(tables.values())).sparkSession
    # A zero-weight placeholder per column keeps the columns of empty tables in the profile.
    placeholders = [(index, None, None, 0) for index in range(len(columns))]
    unpivoted = create_literal_df(
        spark, placeholders, "place int, number bigint, text string, weight int"
    )
    for table, df in tables.items():
        stack_args = [
            f"{index}, {_encode_value_sql(name, sql_type)}, 1"
            for index, (source_table, name, sql_type) in enumerate(columns)
            if source_table == table
        ]
        unpivoted = unpivoted.union(
            df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
        )
    is_string = f"array({', '.join(str(sql_type == 'string') for _, _, sql_type in columns)})[place]"
    stats = (
        unpivoted.groupBy("place", "number", "text")
        .agg(
            F.expr("sum(weight) AS count"),
            F.expr("number IS NULL AND text IS NULL AS is_null"),
        )
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, count)) AS top_count"),
            F.expr(f"min(length(text)) FILTER (WHERE {is_string}) AS min_length"),
            F.expr(f"max(length(text)) FILTER (WHERE {is_string}) AS max_length"),
        )
    )
    name_structs = ", ".join(
        f"struct('{table}' AS table_name, '{name}' AS column_name)"
        for table, name, _ in columns
    )
    return stats.withColumn("place", F.expr(f"array({name_structs})[place]")).select(
        "place.*", *stats.columns[1:]
    )


def _encode_value_sql(column: str, sql_type: str) -> str:
    """Build SQL that encodes a value as a (bigint, string) pair, to avoid casting every integer to a string."""
    return (
        f"bigint(`{column}`), string(NULL)"
        if sql_type in ("int", "bigint")
        else f"bigint(NULL), string(`{column}`)"
    )
