"""Distributed bin packing: compute a size histogram in Spark, build a plan from it, and apply the plan in Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwise.llm.kernels.best_fit import Placement, Plan
from foldwise.operators.ranking import with_position
from foldwise.runtime.session import create_small_dataframe
from foldwise.sources.tables import build_columns_ddl


def compute_size_histogram(items_df: DataFrame) -> dict[int, int]:
    """Collect the item count per ``size`` to the driver. The caller must bound the number of distinct sizes."""
    return dict(items_df.groupBy("size").count().collect())


def assign_bins(items_df: DataFrame, order_by: Sequence[str], plan: Plan) -> DataFrame:
    """Add each item's ``bin`` and its ``offset`` in that bin. Items of equal ``size`` are assigned by ``order_by``."""
    records = (placement._asdict() for placement in plan.placements)
    plan_df = create_small_dataframe(
        items_df.sparkSession, records, build_columns_ddl(Placement._fields, "bigint")
    )
    # Broadcast the plan: it has only a few rows per distinct size, regardless of the item count.
    joined = with_position(items_df, ["size"], order_by).join(
        plan_df.hint("broadcast"), "size"
    )
    matched = joined.selectExpr("*", "position - 1 - first_item AS turn").filter(
        "turn >= 0 AND turn < bins * per_bin"
    )
    bin_exprs = (
        "first_bin + turn DIV per_bin AS bin",
        "used_before + turn % per_bin * size AS offset",
    )
    return matched.selectExpr(*items_df.columns, *bin_exprs)
