"""Customer segmentation on the warehouse sales."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillwright.jobs import serving, training
from tillwright.models import segments
from tillwright.models.segments import CENTRE_COLUMNS, FEATURES
from tillwright.models.store import Models, save_models
from tillwright.operators import reports, silhouette
from tillwright.operators.checkouts import checkouts_to_sales, deduplicate_checkouts
from tillwright.operators.joins import union_all
from tillwright.session import run_concurrently
from tillwright.sources.scratch import checkpoint, new_scratch_location
from tillwright.sources.tables import read_table

# Rule-based segmentation, used as a baseline for the learned segments.
REVENUE_BAND_EXPR = (
    "CASE WHEN total_revenue < 1000 THEN 0 WHEN total_revenue < 5000 THEN 1 ELSE 2 END"
)


def _load_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(reports.customer_totals(read_table(spark, data_dir, "wh_sales")))


def _load_customers_with_revenue_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_customer_totals(spark, data_dir).withColumn(
        "segment", expr(REVENUE_BAND_EXPR)
    )


def train_and_save_segment_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the segment model, save it to a new directory and return the directory path."""
    models_dir = new_scratch_location(spark, "models")
    save_models(
        spark,
        models_dir,
        Models(
            kmeans_model=segments.fit_segment_model(
                _load_customer_totals(spark, data_dir)
            )
        ),
    )
    return models_dir


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment and its centroid, after saving the model and publishing the segments."""
    training_result = training.train_segments(
        read_table(spark, data_dir, "wh_sales"), with_silhouette=False
    )
    training.publish_training_results(
        spark,
        [training_result],
        new_scratch_location(spark, "models"),
        new_scratch_location(spark, "results"),
    )
    return training_result.scored


def segments_from_initial_centroids(
    spark: SparkSession,
    data_dir: str,
    initial_centroids: Sequence[Sequence[float]] | None = None,
) -> DataFrame:
    """Run k-means from the given centroids, which default to each feature's minimum, mean and maximum."""
    customers_df = _load_customer_totals(spark, data_dir)
    kmeans_result = segments.refine_centres(
        customers_df,
        initial_centroids or segments.init_centres_from_range(customers_df),
    )
    segmented_df = kmeans_result.model.with_centres(
        customers_df.select("customer_id", kmeans_result.segment.alias("segment"))
    )
    return segmented_df.withColumn("rounds", lit(kmeans_result.iterations))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the revenue bands."""
    return silhouette.silhouette_by_segment(
        _load_customers_with_revenue_band(spark, data_dir), FEATURES
    )


SEGMENT_SILHOUETTE_SQL = f"""
WITH points AS (
    SELECT customer_id, coalesce(sum(revenue), 0) AS total_revenue, total_revenue::DOUBLE AS x,
           coalesce(sum(quantity), 0)::DOUBLE AS y, {REVENUE_BAND_EXPR} AS segment
    FROM wh_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
means AS (
    SELECT p.customer_id, p.segment = q.segment AS own, avg(sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2)) AS distance
    FROM points p JOIN points q ON p.customer_id != q.customer_id
    GROUP BY p.customer_id, p.segment, q.segment
),
scored AS (
    SELECT segment, min(distance) FILTER (own) AS a, min(distance) FILTER (NOT own) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS s
    FROM points LEFT JOIN means USING (customer_id)
    GROUP BY customer_id, segment
)
SELECT segment, count(*) AS customer_count, avg(s) AS mean_silhouette, (SELECT avg(s) FROM scored) AS overall_silhouette
FROM scored
GROUP BY segment
"""


def segment_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the revenue bands in time linear in the number of customers."""
    return silhouette.estimate_silhouette(
        _load_customers_with_revenue_band(spark, data_dir), FEATURES
    )


def segment_count_sweep(
    spark: SparkSession, data_dir: str, k_values: Sequence[int] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Return the segments, squared error and silhouette score for each k that yields exactly k clusters."""
    customers_df = _load_customer_totals(spark, data_dir)
    models_by_k = segments.fit_segment_models(customers_df, FEATURES, k_values)
    squared_distance = " + ".join(
        f"pow({a} - {b}, 2)" for a, b in zip(FEATURES, CENTRE_COLUMNS, strict=True)
    )

    def evaluate_model(k: int) -> DataFrame:
        segmented_df = (
            models_by_k[k]
            .assign(customers_df)
            .filter(lit(len(models_by_k[k].centres) == k))
        )
        silhouette_score = (
            silhouette.estimate_silhouette(segmented_df, FEATURES).first().silhouette
        )
        return segmented_df.groupBy(lit(k).alias("k"), "segment", *CENTRE_COLUMNS).agg(
            count("*").alias("customer_count"),
            expr(f"sum({squared_distance}) AS squared_error"),
            lit(silhouette_score).cast("double").alias("silhouette"),
        )

    return union_all(
        run_concurrently(
            spark, {k: partial(evaluate_model, k) for k in k_values}
        ).values()
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each learned segment by size, revenue, customer age and labelled fraud."""
    customers_df = _load_customer_totals(spark, data_dir)
    segmented_df = segments.fit_segment_model(customers_df).assign(customers_df)
    detail_dfs = (
        read_table(spark, data_dir, name)
        for name in ("wh_customers", "wh_transactions")
    )
    return reports.segment_profiles(segmented_df, *detail_dfs)


def serve_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment from the saved model, at training time and with the checkout feed included."""
    new_sales_df = deduplicate_checkouts(
        checkouts_to_sales(read_table(spark, data_dir, "checkout_feed"))
    )
    return serving.get_segment_transitions(
        read_table(spark, data_dir, "wh_sales"),
        new_sales_df,
        train_and_save_segment_model(spark, data_dir),
    )


def serve_segments_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customer segments with the saved model, using spend and purchase frequency as features."""
    sales_df = read_table(spark, data_dir, "wh_sales")
    return serving.assign_segments(
        sales_df,
        train_and_save_segment_model(spark, data_dir),
        second_feature="frequency",
    )
