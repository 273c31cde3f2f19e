"""User segmentation by time-of-day app usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from lendprint.features.activity import day_period_count_exprs
from lendprint.operators.frames import aggregate, project, with_columns
from lendprint.scratch import materialize
from lendprint.vocabulary import DAY_PERIODS

SHARE_COLUMNS = tuple(f"{period.lower()}_share" for period in DAY_PERIODS)
# k-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(20)


def usage_segments(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's share of events per day period and their ``segment`` from a k-means model fit on all users.

    Segments are never empty and are numbered by descending size, with ties broken by the smallest user ID.
    """
    share_exprs = {
        name: f"{count_expr} / count(*)"
        for name, count_expr in day_period_count_exprs(SHARE_COLUMNS).items()
    }
    user_shares = materialize(
        aggregate(events.filter("user_id IS NOT NULL"), ["user_id"], share_exprs),
        "shares",
    )
    # Many users have identical shares, so fit the model on distinct profiles weighted by user count.
    profiles = aggregate(
        user_shares,
        SHARE_COLUMNS,
        {"n_users": "count(*)", "first_user": "min(user_id)"},
    )
    profiles = materialize(
        profiles.withColumn("features", array_to_vector(array(*SHARE_COLUMNS))),
        "profiles",
    )
    sample = [row.features.toArray().tolist() for row in profiles.take(k + 1)]
    if not sample:
        return with_columns(user_shares, {"segment": "0"})
    for seed in _SEEDS:
        center_expr = _nearest_center(
            sample if len(sample) <= k else _fit_centers(profiles, k, seed)
        )
        cluster_stats = aggregate(
            profiles,
            [f"{center_expr} AS center"],
            {"standing": "struct(-sum(n_users), min(first_user))"},
        )
        ranked_centers = [
            row.center
            for row in sorted(cluster_stats.take(k), key=lambda row: row.standing)
        ]
        if len(ranked_centers) == min(k, len(sample)):
            segment_expr = f"int(array_position(array({', '.join(map(str, ranked_centers))}), {center_expr})) - 1"
            return project(
                user_shares, ["user_id", *SHARE_COLUMNS], {"segment": segment_expr}
            )
    raise RuntimeError(
        f"k-means found no {k} non-empty segments from {len(_SEEDS)} seeds"
    )


def _fit_centers(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    model = KMeans(k=k, seed=seed, weightCol="n_users", maxIter=300, tol=1e-6).fit(
        profiles
    )
    return [center.tolist() for center in model.clusterCenters()]


def _nearest_center(centers: list[list[float]]) -> str:
    distances = (
        " + ".join(
            f"pow({share} - {value!r}D, 2)" for share, value in zip(SHARE_COLUMNS, c)
        )
        for c in centers
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {index} AS center)"
        for index, distance in enumerate(distances)
    )
    return f"array_min(array({candidates})).center"
