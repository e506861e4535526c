"""Build each suggestion's status history as a versioned table with validity dates (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Cleaning
from heedwise.operators.cleaning import with_outcomes
from heedwise.operators.dedup import input_order
from heedwise.operators.groups import MAX_ROWS_PER_WINDOW, KeyedRows, with_row_number
from heedwise.workspace import checkpoint

_STATE_EXPR = (
    "CASE WHEN is_executed = 1 THEN 'executed' WHEN is_accepted = 1 THEN 'accepted' "
    "WHEN is_dismissed = 1 THEN 'dismissed' ELSE 'ignored' END"
)


def build_status_history(
    snapshots: DataFrame,
    cleaning: Cleaning = Cleaning(),
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return one row per run of a suggestion's consecutive snapshots, in input order, that share a state.

    Non-skewed keys need one shuffle into partitions of bounded size, and a window. Skewed keys get the same
    result from a distributed sort across as many tasks as their size requires.
    """
    key = cleaning.key
    order_cols = input_order(snapshots, cleaning)
    outcomes = with_outcomes(snapshots.dropna(subset=[key]), cleaning)
    states = outcomes.selectExpr(key, *order_cols, f"{_STATE_EXPR} AS state")
    keyed = KeyedRows.of(states, key, max_rows_per_window)
    runs = _runs_by_window(keyed.spread(), key, order_cols)
    if keyed.crowded:
        runs = runs.unionByName(_runs_by_sort(keyed.crowded, key, order_cols))
    return runs.selectExpr(
        key,
        "int(version) AS version",
        "state",
        "previous_state",
        "generated_date AS valid_from",
        "valid_to",
        "bigint(next_step - step) AS snapshots",
    )


def _runs_by_window(states: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Return each run's first snapshot, with its row number (``step``) and the run's exclusive end (``next_step``)."""
    ordered_window = Window.partitionBy(key).orderBy(*order_cols)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step_cols = {
        "step": F.row_number().over(ordered_window),
        "previous_state": F.lag("state").over(ordered_window),
        "steps": F.count("*").over(full_window),
    }
    run_cols = {
        "version": F.row_number().over(ordered_window),
        "valid_to": F.lead("generated_date").over(ordered_window),
        "next_step": F.coalesce(
            F.lead("step").over(ordered_window), F.col("steps") + 1
        ),
    }
    run_starts = (
        states.distinct().withColumns(step_cols).filter("NOT state <=> previous_state")
    )
    return run_starts.withColumns(run_cols).drop("steps")


def _runs_by_sort(states: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Compute :func:`_runs_by_window` using self-joins on consecutive row numbers instead of ``lag`` and ``lead``.

    The full outer join adds a null-state row after each key's last step, which closes its final run.
    """
    steps = with_row_number(states.distinct(), "step", order_cols, [key])
    previous_steps = steps.selectExpr(
        key, "step + 1 AS step", "state AS previous_state"
    )
    changes = checkpoint(
        steps.join(previous_steps, [key, "step"], "full").filter(
            "NOT state <=> previous_state"
        )
    )
    run_starts = with_row_number(changes, "version", ["step"], [key])
    next_runs = run_starts.selectExpr(
        key, "version - 1 AS version", "generated_date AS valid_to", "step AS next_step"
    )
    return run_starts.join(next_runs, [key, "version"])
