"""The claim workflow as an absorbing Markov chain."""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from policybook.functions.labels import DENIED, SETTLED
from policybook.reports.claims import status_transitions

_RESULT_SCHEMA = (
    "claim_category string, claim_status string, moves bigint, "
    "settled_probability double, denied_probability double"
)


def outcome_probabilities(claim_updates: DataFrame) -> DataFrame:
    """Return the probabilities of settlement and denial for each category and open status.

    Spark counts the transitions. Each category's transition matrix is then solved exactly by state
    elimination: statuses are removed one at a time and their transitions are redistributed to their
    predecessors. This needs no subtraction, so an unreachable outcome gets exactly 0, and closed
    cycles of statuses are handled safely.
    """

    def compute_absorption_probabilities(counts: pa.Table) -> pa.Table:
        outgoing = defaultdict(Counter)
        predecessors = defaultdict(set)
        for transition in counts.sort_by(
            [("origin", "ascending"), ("target", "ascending")]
        ).to_pylist():
            outgoing[transition["origin"]][transition["target"]] = transition["count"]
            predecessors[transition["target"]].add(transition["origin"])
        outgoing_totals = {
            status: targets.total() for status, targets in outgoing.items()
        }

        # Eliminate rare statuses first, since they have the fewest transitions to redistribute.
        eliminated = {}
        for status in sorted(outgoing_totals, key=outgoing_totals.get):
            targets = outgoing.pop(status)
            targets.pop(status, None)
            if not (exit_weight := targets.total()):
                continue
            eliminated[status] = {
                target: weight / exit_weight for target, weight in targets.items()
            }
            for predecessor in predecessors[status] & outgoing.keys():
                incoming_weight = outgoing[predecessor].pop(status)
                for target, probability in eliminated[status].items():
                    outgoing[predecessor][target] += incoming_weight * probability
                    predecessors[target].add(predecessor)

        p_settled = Counter({SETTLED: 1.0})
        p_denied = Counter({DENIED: 1.0})
        for status, probabilities in reversed(eliminated.items()):
            p_settled[status] = min(
                sum(p * p_settled[successor] for successor, p in probabilities.items()),
                1.0,
            )
            p_denied[status] = sum(
                p * p_denied[successor] for successor, p in probabilities.items()
            )
        return pa.table(
            {
                "claim_category": counts["category"].slice(0, len(outgoing_totals)),
                "claim_status": list(outgoing_totals),
                "moves": list(outgoing_totals.values()),
                "settled_probability": [float(p_settled[s]) for s in outgoing_totals],
                "denied_probability": [
                    float(min(p_denied[s], 1 - p_settled[s])) for s in outgoing_totals
                ],
            }
        )

    origin = col("previous.claim_status")
    target = col("claim_status")
    return (
        status_transitions(claim_updates, "claim_category")
        .filter((origin != target) & ~origin.isin(SETTLED, DENIED))
        .groupBy(
            col("previous.claim_category").alias("category"),
            origin.alias("origin"),
            target.alias("target"),
        )
        .count()
        .groupBy("category")
        .applyInArrow(compute_absorption_probabilities, _RESULT_SCHEMA)
    )
