"""Check whether a model rerun reproduces the scores of the original run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum absolute score difference for two runs to match on a sample.
RERUN_TOLERANCE = 1e-8

_PAIR_KEYS = ["model_id", "original_id"]


def compare_reruns(scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count shared samples, unmatched samples and score mismatches for each ``(model_id, original_id)`` pair.

    If a model scored a sample more than once, its highest score is used.
    """
    pair_members = pairs.selectExpr(
        *_PAIR_KEYS,
        "stack(2, model_id, true, original_id, false) AS (member, is_rerun)",
    )
    paired_scores = (
        scores.selectExpr("model_id AS member", "sample_id", "score")
        .join(pair_members, "member")
        .groupBy(*_PAIR_KEYS, "sample_id")
        .agg(
            F.expr("max(IF(is_rerun, score, NULL)) AS rerun"),
            F.expr("max(IF(is_rerun, NULL, score)) AS original"),
        )
    )
    count_exprs = {
        "n_shared": "count(rerun - original)",
        "n_only_original": "count_if(rerun IS NULL)",
        "n_only_rerun": "count_if(original IS NULL)",
        "n_different": f"count_if(abs(rerun - original) > {RERUN_TOLERANCE})",
    }
    stats = paired_scores.groupBy(_PAIR_KEYS).agg(
        *(F.expr(count_sql).alias(name) for name, count_sql in count_exprs.items()),
        F.expr("max(abs(rerun - original)) AS max_abs_diff"),
    )
    is_reproduced = F.expr(
        "n_shared > 0 AND n_only_original + n_only_rerun + n_different = 0"
    )
    return (
        pairs.join(stats, _PAIR_KEYS, "left")
        .fillna(0, list(count_exprs))
        .withColumn("is_reproduced", is_reproduced)
    )
