"""Near-duplicate string matching without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.joins import lookup_join
from stratamart.sources.scratch import checkpoint


def find_pairs_one_edit_apart(
    df: DataFrame, group_col: str, text_col: str
) -> DataFrame:
    """Return the pairs ``text_a`` < ``text_b`` within each group that have a Levenshtein distance of 1.

    Two such strings become equal after deleting at most one character from each, so the join uses these deletion
    variants. ``df`` must have no duplicate rows. A variant is then shared by at most one string per position and
    character, regardless of group size.
    """
    variant_expr = "xxhash64(block, concat(left(text, kept), substr(text, kept + 2)))"
    variants_df = _filter_match_candidates(
        df.select(group_col, text_col).toDF("block", "text")
    ).selectExpr(
        "*",
        f"explode_outer(array_distinct(transform(sequence(0, length(text)), kept -> {variant_expr})))",
    )
    left_df = variants_df.toDF(group_col, "text_a", "variant")
    right_df = variants_df.toDF(group_col, "text_b", "variant")
    # Force a sort-merge join: the optimiser sizes the variants by their far smaller input and might broadcast them.
    pairs_df = left_df.join(right_df.hint("merge"), ["variant", group_col]).filter(
        "text_a < text_b"
    )
    return (
        pairs_df.filter(F.levenshtein("text_a", "text_b", 1) == 1)
        .select(group_col, "text_a", "text_b")
        .distinct()
    )


def _filter_match_candidates(df: DataFrame) -> DataFrame:
    """Keep only strings that could have a match: a single edit leaves half of the shorter string intact in both."""
    half_hashes_sql = ", ".join(
        f"xxhash64(block, {shorter_length}, '{side}', {side}(text, ({shorter_length} + {round_up}) div 2))"
        for shorter_length in ("length(text)", "length(text) - 1")
        for side, round_up in (("left", 0), ("right", 1))
    )
    halves_df = df.selectExpr("*", f"explode(array({half_hashes_sql})) AS half")
    shared_halves_df = (
        halves_df.groupBy("half").count().filter("count > 1").select("half")
    )
    return checkpoint(
        lookup_join(halves_df, shared_halves_df, "half", "semi").drop("half").distinct()
    )
