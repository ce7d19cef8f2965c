"""PageRank on the co-purchase network, with edges weighted by the number of shared baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tracktally.operators.network import LINKED_SIZE, Network, PlacedNetwork
from tracktally.sources.scratch import keeps_only_its_result, materialize


@keeps_only_its_result
def co_purchase_rank(
    members: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_steps: int = 200,
    linked_size: int = LINKED_SIZE,
) -> DataFrame:
    """Compute a PageRank ``score`` per non-isolated ``item`` from distinct (basket, item) rows.

    With W the co-occurrence matrix and S its row sums, the scores are S y, where y solves
    (S - damping W) y = 1 - damping, so they average 1. The system is symmetric positive definite,
    so the conjugate gradient method solves it in about half the passes of power iteration.
    The relative error of each score is at most ``tolerance``.
    """
    network = Network.of(members, linked_size)
    with network.in_place() as partitioned:
        return _iterate_until_converged(
            network.nodes(), partitioned, damping, tolerance, max_steps
        )


def _iterate_until_converged(
    nodes: DataFrame,
    network: PlacedNetwork,
    damping: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    reset_prob = 1 - damping
    strength = col("strength")
    solution = col("solution")
    residual = col("residual")
    direction = col("direction")
    matvec = strength * direction - damping * col("received")

    # Initialise each score in proportion to the node's strength (weighted degree).
    state = materialize(nodes.select("node", strength))
    state = (
        state.withColumn("solution", 1 / state.agg(avg(strength)).scalar())
        .withColumn("residual", reset_prob * (1 - strength * solution))
        .withColumn("direction", residual / strength)
    )
    for _ in range(max_steps):
        neighbour_sums = network.spread(state.select("node", direction.alias("value")))
        state = materialize(state.join(neighbour_sums, "node"))
        max_residual, residual_sq_norm, curvature, matvec_sq_norm = state.agg(
            F.max(F.abs(residual)),
            F.sum(residual**2 / strength),
            F.sum(direction * matvec),
            F.sum(matvec**2 / strength),
        ).first()
        if max_residual is None or max_residual <= tolerance * reset_prob:
            return state.select("node", solution * strength).toDF("item", "score")
        alpha = residual_sq_norm / curvature
        beta = alpha * matvec_sq_norm / curvature - 1
        state = (
            state.withColumn("solution", solution + alpha * direction)
            .withColumn("residual", residual - alpha * matvec)
            .withColumn("direction", residual / strength + beta * direction)
            .drop("received")
        )
    raise RuntimeError(f"the scores did not settle within {max_steps} steps")
