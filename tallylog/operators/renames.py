"""Apply a table of renames (``old_name``, ``new_name``, ``reason``; one row per old name)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylog.operators.joins import broadcast_if_small
from tallylog.sources.scratch import materialize

AUTOMATIC_PREFIX = "auto-"


def filter_explicit_renames(renames: DataFrame) -> DataFrame:
    """Return the renames that assign an explicit name to a store or hand-off."""
    return renames.filter(F.col("reason") == "named").select("old_name", "new_name")


def apply_explicit_renames(
    log: DataFrame, renames: DataFrame, column: str = "store"
) -> DataFrame:
    """Map ``column`` to its explicit name, if any, keeping the original in ``old_<column>``."""
    explicit_renames = broadcast_if_small(filter_explicit_renames(renames))
    joined = log.join(explicit_renames, F.col(column) == F.col("old_name"), "left")
    return joined.select(
        F.coalesce("new_name", column).alias(column),
        F.col(column).alias(f"old_{column}"),
        *(name for name in log.columns if name != column),
    )


def resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Return each old name as ``store``, its ordered ``later_names`` and a cycle flag ``endless``.

    Uses pointer jumping: each iteration extends every unresolved chain with the chain starting at
    its last name, so n renames take about log2(n) iterations. A repeated name indicates a cycle.
    """
    later_names = F.col("later_names")
    renamed_again = renames.select(
        F.col("old_name").alias("new_name"), F.lit(True).alias("open")
    )
    rename_chains = renames.join(renamed_again, "new_name", "left").select(
        F.col("old_name").alias("store"),
        F.array("new_name").alias("later_names"),
        F.col("open").isNotNull().alias("open"),
    )
    has_cycle = F.size(F.array_distinct(later_names)) < F.size(later_names)
    is_unresolved = F.col("open") & ~has_cycle
    while not rename_chains.filter(is_unresolved).isEmpty():
        next_chains = rename_chains.toDF("end", "onward_names", "onward_open")
        with_chain_end = rename_chains.withColumn(
            "end", F.when(is_unresolved, F.element_at(later_names, -1))
        )
        extended_chains = with_chain_end.join(next_chains, "end", "left").select(
            "store",
            F.coalesce(F.concat(later_names, "onward_names"), later_names).alias(
                "later_names"
            ),
            F.coalesce("onward_open", "open").alias("open"),
        )
        rename_chains = materialize(extended_chains)
    return rename_chains.select("store", "later_names", has_cycle.alias("endless"))


def with_final_name(df: DataFrame, rename_chains: DataFrame) -> DataFrame:
    """Add ``later_names`` and ``final_name`` for each ``store``; both are null for a cycle."""
    is_acyclic = ~F.coalesce("endless", F.lit(False))
    later_names = F.coalesce("later_names", F.array().cast("array<string>"))
    final_name = F.coalesce(F.element_at("later_names", -1), "store")
    return (
        df.join(rename_chains, "store", "left")
        .withColumns(
            {
                "later_names": F.when(is_acyclic, later_names),
                "final_name": F.when(is_acyclic, final_name),
            }
        )
        .drop("endless")
    )
