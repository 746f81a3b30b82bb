"""Customer identity resolution: duplicate candidates, identity clusters and golden records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.feeds import CUSTOMERS, DEMOGRAPHICS
from stratamart.functions.text import NOT_AVAILABLE, loose_key, match_key
from stratamart.operators.components import find_connected_components
from stratamart.operators.joins import Lookup, lookup_join
from stratamart.operators.similarity import find_pairs_one_edit_apart
from stratamart.plans.cleansing import CUSTOMER_TIEBREAKERS, customer_rules
from stratamart.plans.layers import Layers


def find_duplicate_candidates(layers: Layers) -> DataFrame:
    """Find customer pairs with the same birth date whose lowercased full names are within an edit distance of 1.

    Names are compared once per distinct spelling and birth date, and only the matches are joined back to customers.
    """
    customers = layers.silver(CUSTOMERS).filter(
        "cst_firstname != '' AND cst_lastname != ''"
    )
    customers = customers.withColumn("number", match_key("cst_key"))
    dob_df = (
        layers.silver(DEMOGRAPHICS)
        .filter("bdate IS NOT NULL")
        .select(match_key("cid").alias("number"), "bdate")
    )
    joined = lookup_join(customers, dob_df.distinct(), "number", "inner")
    person_lookup = Lookup(
        joined.selectExpr(
            "struct(bdate, lower(concat(cst_firstname, ' ', cst_lastname)) AS name) AS person",
            "cst_id",
        ),
        "person",
        store=True,
    )

    names = person_lookup.table.groupBy("person.bdate", "person.name").count()
    exact = names.filter("count > 1").selectExpr(
        "bdate", "name AS text_a", "name AS text_b", "0 AS name_distance"
    )
    matches = exact.unionByName(
        find_pairs_one_edit_apart(names, "bdate", "name").selectExpr(
            "*", "1 AS name_distance"
        )
    )
    left = person_lookup.join(
        matches.selectExpr("*", "struct(bdate, text_a AS name) AS person"), "inner"
    )
    left = left.selectExpr(
        "bdate",
        "name_distance",
        "cst_id AS one_id",
        "struct(bdate, text_b AS name) AS person",
    )
    # A frequent name and birth date yields many pairs. Repartition so that no single task has to write them all.
    left = left.repartition(left.sparkSession.sparkContext.defaultParallelism, "one_id")
    return (
        person_lookup.join(left, "inner")
        .filter("name_distance = 1 OR one_id < cst_id")
        .groupBy(
            F.expr("least(one_id, cst_id) AS customer_id_a"),
            F.expr("greatest(one_id, cst_id) AS customer_id_b"),
        )
        .agg(
            F.expr("min(bdate) AS birth_date"),
            F.expr("min(name_distance) AS name_distance"),
        )
    )


def build_identity_clusters(layers: Layers) -> DataFrame:
    """Cluster customer IDs that are transitively linked by shared customer numbers.

    Every ID is returned with its cluster's smallest ID and size. All raw versions are used, because an old version of
    a migrated account carries the previous account's number. IDs sharing a number are linked only to the smallest of
    them, which gives the same connected components as linking all pairs.
    """
    versions = layers.bronze(CUSTOMERS).filter("cst_id IS NOT NULL")
    accounts = versions.select("cst_id", loose_key("cst_key").alias("number")).filter(
        "number != ''"
    )
    id_ranges = accounts.groupBy("number").agg(
        F.expr("min(cst_id) AS first_id"), F.expr("max(cst_id) AS last_id")
    )
    edges = lookup_join(
        accounts,
        id_ranges.filter("first_id != last_id").drop("last_id"),
        "number",
        "inner",
    )
    components = find_connected_components(edges, "cst_id", "first_id").toDF(
        "customer_id", "cluster_id"
    )

    clusters = Lookup(
        components.groupBy("cluster_id").agg(F.expr("count(*) + 1 AS cluster_size")),
        "cluster_id",
    )
    members = clusters.join(components).unionByName(
        clusters.table.selectExpr("*", "cluster_id AS customer_id")
    )
    singletons = versions.selectExpr(
        "cst_id AS customer_id", "cst_id AS cluster_id", "1L AS cluster_size"
    )
    return (
        singletons.unionByName(members)
        .groupBy("customer_id")
        .agg(
            F.expr("min(cluster_id) AS cluster_id"),
            F.expr("max(cluster_size) AS cluster_size"),
        )
    )


def build_golden_records(layers: Layers) -> DataFrame:
    """Return the latest record per customer, filling each missing value from the latest version that has it.

    Each value is selected with a single ``min``, so partial aggregation reduces duplicates and hot keys before the
    shuffle.
    """
    versions = layers.bronze(CUSTOMERS).filter("cst_id IS NOT NULL")
    sort_key = f"struct(cst_create_date IS NULL, -unix_date(cst_create_date), {', '.join(CUSTOMER_TIEBREAKERS)})"
    cleansed = versions.selectExpr("*", f"{sort_key} AS age").withColumns(
        customer_rules()
    )

    def is_missing(column: str) -> str:
        is_code = column in ("cst_marital_status", "cst_gndr")
        return (
            f"{column} = '{NOT_AVAILABLE}'"
            if is_code
            else f"coalesce(trim({column}), '') = ''"
        )

    merged = cleansed.groupBy("cst_id").agg(
        F.expr("min(age) AS newest"),
        F.expr("max(cst_create_date) AS cst_create_date"),
        *(
            F.expr(f"min(struct({is_missing(name)}, age, {name} AS value)) AS {name}")
            for name in CUSTOMER_TIEBREAKERS
        ),
    )
    return merged.selectExpr(
        "cst_id",
        *(f"{name}.value AS {name}" for name in CUSTOMER_TIEBREAKERS),
        "cst_create_date",
        " + ".join(f"int({name}.age != newest)" for name in CUSTOMER_TIEBREAKERS)
        + " AS filled_count",
    )
