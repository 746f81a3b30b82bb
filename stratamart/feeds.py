"""File locations and bronze and silver schemas for the six CRM and ERP feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_TEXT_LENGTH = 50
LOAD_TIMESTAMP_COLUMN = "dwh_create_date"
# Lineage column identifying a row's source file. Not present in every table.
FILE_ID = "file_id"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Feed:
    """A source table definition. ``columns`` are in CSV field order and are all nullable.

    If ``dated_by`` is set, the silver table is partitioned by the month of that column.
    """

    name: str
    file_stem: str
    columns: Columns
    cleansed_columns: Columns = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def business_columns(self) -> Columns:
        """The cleansed columns, which default to the raw ones."""
        return self.cleansed_columns or self.columns

    @property
    def silver_columns(self) -> Columns:
        """The silver table schema: the business columns plus the load timestamp."""
        return {**self.business_columns, LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"}


CUSTOMERS = Feed(
    name="crm_cust_info",
    file_stem="source_crm/cust_info",
    columns={
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
)

PRODUCTS = Feed(
    name="crm_prd_info",
    file_stem="source_crm/prd_info",
    columns={
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    cleansed_columns={
        "prd_id": "bigint",
        "prd_cat_id": "string",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
)

SALES = Feed(
    name="crm_sales_details",
    file_stem="source_crm/sales_details",
    columns={
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    cleansed_columns={
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "date",
        "sls_ship_dt": "date",
        "sls_due_dt": "date",
        "sls_sales": "bigint",
        "sls_quantity": "int",
        "sls_price": "bigint",
    },
    dated_by="sls_order_dt",
)
SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

DEMOGRAPHICS = Feed(
    name="erp_cust_az12",
    file_stem="source_erp/CUST_AZ12",
    columns={"cid": "string", "bdate": "date", "gen": "string"},
)

LOCATIONS = Feed(
    name="erp_loc_a101",
    file_stem="source_erp/LOC_A101",
    columns={"cid": "string", "country": "string"},
)

CATEGORIES = Feed(
    name="erp_px_cat_g1v2",
    file_stem="source_erp/PX_CAT_G1V2",
    columns={
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
)

# In load order.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
