"""Fixed-point iteration over DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from tarnhouse.plans.scratch import ScratchSpace, materialize


def iterate_until_convergence(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], progress: Column
) -> DataFrame:
    """Apply `step` until the aggregate `progress` stops changing, with no iteration limit.

    Each state is materialized to the shared folder. This truncates the lineage, so plans don't grow
    and losing an executor costs at most one iteration.
    """
    with ScratchSpace(state.sparkSession) as scratch:
        previous_metric = None
        while True:
            state = scratch.keep(state)
            current_metric = state.agg(progress).first()
            if current_metric == previous_metric:
                return materialize(state)
            previous_metric, state = current_metric, step(state)
