"""Decodes coded silver columns using a versioned mapping table, so that adding a code only requires a new row."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, Feed
from stratamart.functions.text import NOT_AVAILABLE, loose_key, match_key
from stratamart.operators.joins import union_with_label, lookup_join
from stratamart.plans import cleansing
from stratamart.plans.audit import DataQualityError
from stratamart.plans.layers import Layers
from stratamart.plans.silver import write_cleansed_table
from stratamart.session import run_concurrently
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import SILVER, Warehouse

MAPPING_TABLE = "code_mappings"

# Maps each coded column to its feed and the function that normalizes its raw value into a lookup key.
CODED_COLUMNS = {
    "cst_marital_status": (CUSTOMERS, match_key),
    "cst_gndr": (CUSTOMERS, match_key),
    "prd_line": (PRODUCTS, loose_key),
    "gen": (DEMOGRAPHICS, loose_key),
    "country": (LOCATIONS, loose_key),
}
# Mappings used by the standard load, followed by additional spellings found in the source systems.
BUILT_IN_LABELS = {
    "cst_marital_status": cleansing.MARITAL_STATUSES,
    "cst_gndr": cleansing.CRM_GENDERS,
    "prd_line": cleansing.PRODUCT_LINES,
    "gen": cleansing.ERP_GENDERS,
    "country": cleansing.COUNTRIES,
}
ADDITIONAL_LABELS = {
    "cst_marital_status": {"SINGLE": "Single", "MARRIED": "Married"},
    "cst_gndr": {"MALE": "Male", "FEMALE": "Female"},
    "country": {
        "UK": "UK",
        "U.S.A.": "USA",
        "DEUTSCHLAND": "Germany",
        "FR": "France",
        "CA": "Canada",
        "AU": "Australia",
    },
}


def build_mapping_rows(
    spark: SparkSession, *mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Flatten ``{column: {code: label}}`` mappings into a DataFrame for :meth:`CodeMappings.store`."""
    rows = [
        (column, *entry)
        for mapping in mappings
        for column, codes in mapping.items()
        for entry in codes.items()
    ]
    return create_literal_df(
        spark, rows, "column_name string, code string, label string"
    )


class CodeMappings:
    """Manages a warehouse's code mapping table and uses it to load silver from the bronze data in ``layers``."""

    def __init__(self, warehouse: Warehouse, layers: Layers):
        self._warehouse = warehouse
        self._layers = layers
        self._table = warehouse.batch_table(
            SILVER, MAPPING_TABLE, partition_by="version"
        )

    def store(self, version: int, df: DataFrame) -> None:
        """Store a version's ``column_name``, ``code`` and ``label`` rows. Raise if a code has conflicting labels."""
        df = (
            df.dropna()
            .select("column_name", match_key("code").alias("code"), "label")
            .distinct()
        )
        if (
            conflict := df.groupBy("column_name", "code")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise DataQualityError(
                f"Version {version} gives the code {conflict.code!r} of {conflict.column_name} several labels"
            )
        self._table.replace(
            df.withColumn("version", F.lit(version)), partitions=[str(version)]
        )

    def load_silver(self, version: int, since: int | None = None) -> list[Feed]:
        """Load all coded tables using ``version``, or only those whose mappings differ from version ``since``."""
        columns = list(CODED_COLUMNS)
        if since is not None:
            combined = self._version(version).union(self._version(since))
            diff = (
                combined.groupBy(*combined.columns)
                .count()
                .filter("count = 1")
                .select("column_name")
                .distinct()
            )
            changed_columns = {row.column_name for row in diff.collect()}
            columns = [column for column in columns if column in changed_columns]
        feeds = list(dict.fromkeys(CODED_COLUMNS[column][0] for column in columns))
        if feeds:
            run_concurrently(
                self._warehouse.spark,
                *(partial(self._load, feed, version) for feed in feeds),
            )
        return feeds

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Count silver rows by coded column, ``old_label`` and ``new_label`` to compare two mapping versions."""
        codes = {
            column: self._with_codes(feed).select(f"_{column}")
            for column, (feed, _) in CODED_COLUMNS.items()
        }
        all_codes = union_with_label(
            "column_name", {column: df.toDF("coded") for column, df in codes.items()}
        )
        code_counts = all_codes.groupBy("column_name", "coded").count()
        for label_column, version in {
            "old_label": old_version,
            "new_label": new_version,
        }.items():
            code_counts = self._labelled(code_counts, "coded", label_column, version)
        return code_counts.groupBy("column_name", "old_label", "new_label").agg(
            F.expr("sum(count) AS row_count")
        )

    def _version(self, version: int) -> DataFrame:
        if str(version) not in self._table.partitions:
            raise ValueError(f"No version {version} of the code mappings is stored")
        return self._table.read([str(version)]).drop("version")

    def _load(self, feed: Feed, version: int) -> None:
        df = self._with_codes(feed)
        for column in _get_coded_columns(feed):
            df = self._labelled(df, f"_{column}", column, version)
        write_cleansed_table(
            self._warehouse,
            feed,
            df.select(*feed.business_columns),
            self._layers.run_time,
        )

    def _with_codes(self, feed: Feed) -> DataFrame:
        """Return the cleansed rows with a ``_<column>`` struct of column name and source code per coded column."""
        codes = {
            f"_{column}": F.struct(
                F.lit(column).alias("column_name"),
                CODED_COLUMNS[column][1](column).alias("code"),
            )
            for column in _get_coded_columns(feed)
        }
        return cleansing.clean_feed(
            feed, self._layers.bronze(feed).withColumns(codes), self._layers.run_date
        )

    def _labelled(
        self, df: DataFrame, join_key: str, label_column: str, version: int
    ) -> DataFrame:
        labels = self._version(version).select(
            F.struct("column_name", "code").alias(join_key), "label"
        )
        label = F.coalesce("label", F.lit(NOT_AVAILABLE))
        return (
            lookup_join(df, labels, join_key)
            .withColumn(label_column, label)
            .drop("label")
        )


def _get_coded_columns(feed: Feed) -> Sequence[str]:
    return [
        column
        for column, (column_feed, _) in CODED_COLUMNS.items()
        if column_feed is feed
    ]
