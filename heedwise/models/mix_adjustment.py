"""Mix-adjusted acceptance rates: rep rates controlled for use-case mix, and vice versa.

The model is ``accepted = mean + rep effect + use-case effect``, fitted by ridge regression. Given the
use-case effects, each rep's effect has a closed form. Substituting it leaves a linear system in the use
cases alone, which is solved by preconditioned conjugate gradients. The solver is matrix-free: each
matrix-vector product is one pass over the counts per rep and use case.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.errors import ConvergenceError
from heedwise.operators.joins import prepare_lookup
from heedwise.operators.kpis import summed
from heedwise.workspace import spill

PENALTY = 50.0
TOLERANCE = 1e-6
MAX_ITERATIONS = 200


def fit_adjusted_rates(
    counts: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per rep and per use case, with ``adjusted_rate`` within ``tolerance`` of the exact fit."""
    keys = ["rep_id", "usecase"]
    cells = spill(
        counts.dropna(subset=keys).groupBy(*keys).agg(*summed("total", "accepted"))
    )
    global_mean = cells.selectExpr("zeroifnull(sum(accepted) / sum(total))").first()[0]
    centred = cells.withColumn(
        "excess", F.col("accepted") - F.col("total") * global_mean
    )
    fitted = centred.join(
        prepare_lookup(_solve_usecase_effects(centred, penalty, tolerance)), "usecase"
    )

    def aggregate_rates(level: str, key: str, effect: Column) -> DataFrame:
        return fitted.groupBy(
            F.lit(level).alias("level"), F.col(key).alias("dimension")
        ).agg(
            F.expr("sum(total) AS suggestions"),
            F.expr("sum(accepted) / sum(total) AS raw_rate"),
            (effect + global_mean).alias("adjusted_rate"),
        )

    rep_effect = F.expr("sum(excess - total * effect)") / (F.sum("total") + penalty)
    return aggregate_rates("rep", "rep_id", rep_effect).union(
        aggregate_rates("usecase", "usecase", F.max("effect"))
    )


def _solve_usecase_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the ``effect`` of each use case. The solver state is a DataFrame with one row per use case."""
    # Persist while partitioned by rep to avoid reshuffling the cells on every iteration.
    weighted = cells.withColumn(
        "share", F.col("total") / (_sum_per_rep(F.col("total")) + penalty)
    ).persist()
    try:
        state, previous_norm = spill(_init_solver_state(weighted, penalty)), float(
            "inf"
        )
        for _ in range(MAX_ITERATIONS):
            # The matrix is diagonally dominant, so max(|residual| / row sum) bounds every effect's error.
            convergence = state.selectExpr(
                "sum(residual * residual / diagonal)", "max(abs(residual) / row_sum)"
            )
            norm, error_bound = convergence.first()
            if not error_bound or error_bound <= tolerance:
                return state.select("usecase", "effect")
            direction = F.expr("residual / diagonal") + F.col("direction") * (
                norm / previous_norm
            )
            state = spill(
                _with_matrix_vector_product(
                    state.withColumn("direction", direction), weighted, penalty
                )
            )
            step_size = norm / state.selectExpr("sum(direction * response)").first()[0]
            updates = {
                "effect": F.col("effect") + F.col("direction") * step_size,
                "residual": F.col("residual") - F.col("response") * step_size,
            }
            state, previous_norm = state.withColumns(updates).drop("response"), norm
    finally:
        weighted.unpersist()
    raise ConvergenceError(
        f"The mix adjustment did not reach {tolerance} in {MAX_ITERATIONS} iterations"
    )


def _init_solver_state(cells: DataFrame, penalty: float) -> DataFrame:
    """Initialize all effects to zero, so ``residual`` equals the system's right-hand side."""
    by_usecase = cells.withColumn(
        "residual", _subtract_rep_effect(F.col("excess"))
    ).groupBy("usecase")
    return by_usecase.agg(
        F.sum("residual").alias("residual"),
        (F.expr("sum(total * (1 - share))") + penalty).alias("diagonal"),
        ((F.sum("share") + 1) * penalty).alias("row_sum"),
        F.lit(0.0).alias("effect"),
        F.lit(0.0).alias("direction"),
    )


def _with_matrix_vector_product(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``direction``."""
    product = (
        cells.join(prepare_lookup(state.select("usecase", "direction")), "usecase")
        .withColumn("moved", _subtract_rep_effect(F.expr("total * direction")))
        .groupBy("usecase")
        .agg((F.sum("moved") + F.max("direction") * penalty).alias("response"))
    )
    return state.join(product, "usecase")


def _subtract_rep_effect(value: Column) -> Column:
    """Return the residual of a cell's value after subtracting the regularized rep effect."""
    return value - F.col("share") * _sum_per_rep(value)


def _sum_per_rep(value: Column) -> Column:
    """Sum ``value`` per rep. Each window partition has at most one row per use case."""
    return F.sum(value).over(Window.partitionBy("rep_id"))
