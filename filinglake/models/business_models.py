"""Cluster banks into peer groups by business model rather than by size."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row, SparkSession

from filinglake.functions.expressions import (
    aliased_exprs,
    literal,
    aliased_columns,
    stack_expr,
)
from filinglake.models.linear import with_features
from filinglake.operators.ranks import with_percent_rank
from filinglake.plans.panel import get_current_filings
from filinglake.sinks.tables import ensure_database, write_table
from filinglake.sources.tables import read_table
from filinglake.workspace import materialize_with_metrics

# Maps each feature to its source column. The feature is the median over a bank's filings.
CLUSTER_FEATURES = {
    "loan_share": "loan_share",
    "deposit_share": "deposit_share",
    "margin": "nim",
}

# Fitting stops once no centroid moves by this many standard deviations. At that point, well under
# 1% of banks would still be reassigned.
CONVERGENCE_TOLERANCE = 0.004
CONVERGENCE_FRACTION = 0.002

# Quantile boundaries can shift by one bank either way, so a split whose cost is within this
# fraction of the k-means cost is also tried.
SPLIT_MARGIN = 0.2


def business_model_clusters(
    spark: SparkSession, data_dir: str, database: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster banks by their median loan share, deposit share and margin, using k-means.

    K-means can converge to a poor local optimum, so its result is compared with single-feature
    quantile splits. If one has a comparable or lower cost, the fit is repeated from its centroids.

    The `business_models` table stores each cluster's size and feature means along with the scaling
    parameters, which is enough to assign a new bank to a cluster.
    """
    filings = get_current_filings(
        read_table(spark, data_dir, "financials"), *CLUSTER_FEATURES.values()
    )
    banks, scaling = materialize_with_metrics(
        filings.where(
            " AND ".join(
                f"{column} IS NOT NULL" for column in CLUSTER_FEATURES.values()
            )
        )
        .groupBy("cert")
        .agg(
            *aliased_columns(
                **{
                    feature: f"median({column})"
                    for feature, column in CLUSTER_FEATURES.items()
                }
            )
        ),
        **{f"{feature}_center": f"avg({feature})" for feature in CLUSTER_FEATURES},
        **{
            f"{c}_scale": f"IF(min({c}) < max({c}), stddev_pop({c}), NULL)"
            for c in CLUSTER_FEATURES
        },
    )
    literals = {name: f"DOUBLE({literal(value)})" for name, value in scaling.items()}
    if scaling["margin_center"] is None:
        assigned = banks.selectExpr("*", "0 AS prediction")
    else:
        standardized = {
            feature: f"({feature} - {literals[f'{feature}_center']}) / {literals[f'{feature}_scale']}"
            for feature in CLUSTER_FEATURES
        }
        features_df = with_features(banks, standardized)
        # Each init step finds a new point, so this yields enough centroids despite many duplicates.
        kmeans = KMeans(
            k=clusters,
            initSteps=clusters - 1,
            maxIter=200,
            tol=CONVERGENCE_TOLERANCE,
            seed=0,
        )
        model = kmeans.fit(features_df)
        assigned = model.transform(features_df)
        feature_exprs = [f"coalesce({expr}, 0D)" for expr in standardized.values()]
        cost, centroids = _find_best_quantile_split(banks, feature_exprs, clusters)
        if cost * (1 - SPLIT_MARGIN) < model.summary.trainingCost - 1e-9:
            refined, cost = _refine_clusters(banks, feature_exprs, centroids)
            assigned = refined if cost < model.summary.trainingCost else assigned
    members = assigned.selectExpr(
        "cert", *CLUSTER_FEATURES, "prediction + 1 AS cluster"
    )
    cluster_stats = members.groupBy("cluster").agg(
        *aliased_columns(
            banks="count(*)",
            **{feature: f"avg({feature})" for feature in CLUSTER_FEATURES},
        )
    )
    write_table(
        cluster_stats.selectExpr("*", *aliased_exprs(**literals)),
        f"{ensure_database(spark, database)}.business_models",
    )
    return members


def _collect_cluster_stats(
    rows: DataFrame,
    keys: Sequence[str],
    feature_exprs: Sequence[str],
    **extra_aggs: str,
) -> list[Row]:
    """Collect the centroid (`centre`) and sum of squared errors (`scatter`) of a few groups."""
    centroid = f"array({', '.join(f'avg({expr})' for expr in feature_exprs)})"
    cost = f"count(*) * ({' + '.join(f'var_pop({expr})' for expr in feature_exprs)})"
    return sorted(
        rows.groupBy(*keys)
        .agg(*aliased_columns(centre=centroid, scatter=cost, **extra_aggs))
        .collect()
    )


def _find_best_quantile_split(
    banks: DataFrame, feature_exprs: Sequence[str], clusters: int
) -> tuple[float, list[list[float]]]:
    """Return the cost and centroids of the lowest-cost quantile split on a single feature.

    A tiny offset proportional to `cert` breaks ties between banks with the same feature value.
    """
    epsilon = literal(1e-9 / banks.selectExpr("max(abs(DOUBLE(cert))) + 1").first()[0])
    sort_keys = {
        feature: [f"{expr} + cert * {epsilon}"]
        for feature, expr in zip(CLUSTER_FEATURES, feature_exprs)
    }
    unpivoted = banks.selectExpr("*", stack_expr(sort_keys, ("trait", "value")))
    binned = with_percent_rank(unpivoted, ["trait"], "value", "cert").selectExpr(
        "*",
        f"BIGINT(round(rank * (group_rows - 1))) * {clusters} DIV group_rows AS part",
    )
    cluster_stats = _collect_cluster_stats(binned, ["trait", "part"], feature_exprs)
    splits = (
        [row for row in cluster_stats if row.trait == feature]
        for feature in CLUSTER_FEATURES
    )
    return min(
        (sum(b.scatter for b in bins), [b.centre for b in bins]) for bins in splits
    )


def _refine_clusters(
    banks: DataFrame, feature_exprs: Sequence[str], centroids: list[list[float]]
) -> tuple[DataFrame, float]:
    """Run Lloyd's algorithm from `centroids`; return the banks with a `prediction`, and the cost.

    An empty cluster is reinitialized at the bank that is farthest from its assigned centroid.
    """

    def squared_distances_expr(points: list[list[float]]) -> str:
        distances = (
            " + ".join(
                f"pow({expr} - {literal(coord)}, 2)"
                for expr, coord in zip(feature_exprs, point)
            )
            for point in points
        )
        return f"array({', '.join(distances)})"

    previous_cluster = "-1"
    while True:
        min_distance = f"array_min({squared_distances_expr(centroids)})"
        nearest_cluster = f"INT(array_position({squared_distances_expr(centroids)}, {min_distance}) - 1)"
        assigned = banks.selectExpr("*", f"{nearest_cluster} AS prediction")
        cluster_stats = _collect_cluster_stats(
            assigned,
            ["prediction"],
            feature_exprs,
            moved=f"avg(INT(prediction <> {previous_cluster}))",
            farthest=f"max(struct({min_distance}, array({', '.join(feature_exprs)})))",
        )
        max_distance, outlier = max(row.farthest for row in cluster_stats)
        new_seeds = (
            [outlier]
            if len(cluster_stats) < len(centroids) and max_distance > 1e-12
            else []
        )
        if not new_seeds and all(
            row.moved <= CONVERGENCE_FRACTION for row in cluster_stats
        ):
            return assigned, sum(row.scatter for row in cluster_stats)
        previous_cluster = nearest_cluster
        centroids = [row.centre for row in cluster_stats] + new_seeds * (
            len(centroids) - len(cluster_stats)
        )
