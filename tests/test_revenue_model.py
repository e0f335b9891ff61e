"""Tests for the random forest revenue model."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.laws import assert_close_fit
from tests.support import make_df, collect_sorted
from tillwright.models import revenue as forests
from tillwright.models.regression_trees import grow_tree
from tillwright.models.revenue import (
    StoredForest,
    TabulatedForest,
    fit_revenue_model,
    filter_training_sales,
)
from tillwright.models.store import Models, load_models, save_models
from tillwright.plans import revenue
from tillwright.schemas import SALES_SCHEMA
from tillwright.session import create_local_dataframe


def reference_tree_predict(
    inputs: np.ndarray, targets: np.ndarray, point: np.ndarray
) -> float:
    """Predict one point with a least-squares tree grown on unaggregated rows by exhaustive split search."""
    splits = [
        (axis, (low + high) / 2)
        for axis in (0, 1)
        for low, high in zip(
            np.unique(inputs[:, axis]), np.unique(inputs[:, axis])[1:], strict=False
        )
    ]
    if not splits:
        return targets.mean()

    def squared_error(split: tuple) -> float:
        left = inputs[:, split[0]] <= split[1]
        return targets[left].var() * left.sum() + targets[~left].var() * (~left).sum()

    axis, threshold = min(splits, key=squared_error)
    same_side = (inputs[:, axis] <= threshold) == (point[axis] <= threshold)
    return reference_tree_predict(inputs[same_side], targets[same_side], point)


@pytest.mark.parametrize("seed", range(5))
def test_tree_on_aggregated_rows_matches_reference_on_raw_rows(seed):
    rng = np.random.default_rng(seed)
    levels = [np.sort(rng.uniform(0, 10, size)) for size in (7, 9)]
    # Leave whole grid rows and columns empty so that each split threshold is observable and no two splits tie.
    observed_cells = [(i, j) for i in (0, 3, 4, 6) for j in (1, 2, 6)]
    cells = np.array(observed_cells).repeat(
        rng.integers(1, 5, len(observed_cells)), axis=0
    )
    targets = rng.normal(size=len(cells))
    counts, totals = np.zeros((2, 7, 9))
    np.add.at(counts, tuple(cells.T), 1)
    np.add.at(totals, tuple(cells.T), targets)
    inputs = np.column_stack([levels[0][cells[:, 0]], levels[1][cells[:, 1]]])
    expected = [
        [reference_tree_predict(inputs, targets, np.array([x, y])) for y in levels[1]]
        for x in levels[0]
    ]
    grid = np.stack(np.meshgrid(*levels, indexing="ij"), axis=-1)
    occupied = counts > 0
    tree = grow_tree(
        grid[occupied], counts[occupied], totals[occupied] / counts[occupied]
    )
    np.testing.assert_allclose(
        tree.predict(grid.reshape(-1, 2)).reshape(7, 9), expected
    )


def test_tree_fits_alternating_targets_exactly():
    points = np.column_stack([np.arange(20_000.0), np.zeros(20_000)])
    targets = points[:, 0] % 2
    assert (
        grow_tree(points, np.ones(20_000), targets).predict(points) == targets
    ).all()


def test_forest_fits_warehouse_sales(spark, given_dir, given):
    predictions = revenue.predict_revenue_with_random_forest(
        spark, given_dir
    ).toPandas()
    assert len(predictions) == given("wh_sales").count()
    assert (
        predictions.predicted_revenue.isna()
        == (predictions.quantity.isna() | predictions.discount.isna())
    ).all()
    assert_close_fit(predictions.dropna())


def test_forest_depends_on_seed_but_not_partitioning(given):
    model = fit_revenue_model(given("wh_sales"), trees=10)
    assert fit_revenue_model(given("wh_sales").repartition(5), trees=10) == model
    assert fit_revenue_model(given("wh_sales"), trees=10, seed=7) != model


@pytest.mark.parametrize(
    ("bulk_sales", "bulk_quantities"), [(1000, 123), (10_000, 9994)]
)
def test_forest_fits_skewed_quantities_with_extreme_outlier(
    spark, bulk_sales, bulk_quantities
):
    bulk_expr = f"100 + id % {bulk_quantities} * 7"
    sales = spark.range(200_000).selectExpr(
        "id AS sale_id",
        f"int(CASE WHEN id = 0 THEN 90000000 WHEN id <= {bulk_sales} THEN {bulk_expr} ELSE 1 + id % 5 END) AS quantity",
        "0D AS discount",
    )
    sales = sales.withColumn("revenue", expr("if(sale_id = 0, 20, quantity * 20)"))
    predictions = (
        fit_revenue_model(sales, trees=20).predict(sales).toArrow().to_pandas()
    )
    assert_close_fit(predictions)
    assert (
        (predictions.predicted_revenue / predictions.revenue)[predictions.sale_id > 0]
        .between(0.7, 1.3)
        .all()
    )


def test_stored_and_tabulated_forest_predictions_match(given, monkeypatch):
    tabulated = fit_revenue_model(given("wh_sales"), trees=12)
    monkeypatch.setattr(forests, "TABULATED_NODES", 0)
    monkeypatch.setattr(forests, "INPUTS_PER_TASK", 50)
    stored = fit_revenue_model(given("wh_sales"), trees=12)
    assert isinstance(tabulated, TabulatedForest) and isinstance(stored, StoredForest)
    predictions = [
        forest.predict(given("score_requests")) for forest in (tabulated, stored)
    ]
    assert predictions[0].dtypes == predictions[1].dtypes
    assert (
        len(
            {
                tuple(collect_sorted(df, "request_id", "predicted_revenue"))
                for df in predictions
            }
        )
        == 1
    )


def test_multi_region_forest_fits_and_is_saved_in_model_directory(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(forests, "REGION_BAGS", 300)
    sales = spark.range(4000).selectExpr(
        "id AS sale_id", "id % 100 AS quantity", "id % 7 / 10 AS discount"
    )
    sales = sales.withColumn("revenue", expr("pmod(hash(quantity, discount), 500)"))
    save_models(
        spark, str(tmp_path), Models(sales_model=fit_revenue_model(sales, trees=15))
    )
    loaded_model = load_models(spark, str(tmp_path), "sales_model").sales_model
    assert len(loaded_model.borders) > 9 and loaded_model.location.startswith(
        str(tmp_path)
    )
    assert_close_fit(loaded_model.predict(sales).toPandas())


def test_single_training_row_gives_constant_prediction(spark):
    sale = make_df(
        spark,
        SALES_SCHEMA,
        [{"sale_id": 1, "quantity": 2, "discount": 0, "revenue": "0.10"}],
    )
    assert fit_revenue_model(sale).predictions == [0.1]


def test_predict_buckets_by_threshold_and_returns_null_for_invalid_inputs(spark):
    model = TabulatedForest(
        quantity_cuts=[0.0, 2.0],
        discount_cuts=[],
        predictions=[-5.0, 5.0, 15.0],
        trees=1,
    )
    expected = {
        -1e300: -5,
        -0.0: -5,
        0.1: 5,
        2.0: 5,
        2.01: 15,
        float("inf"): None,
        float("nan"): None,
        None: None,
    }
    rows = [(index, quantity, 0.7) for index, quantity in enumerate(expected)]
    requests = create_local_dataframe(
        spark, rows, "n int, quantity double, discount double"
    )
    assert collect_sorted(model.predict(requests), "n", "predicted_revenue") == list(
        enumerate(expected.values())
    )


def test_served_predictions_are_close_to_mean_revenue_per_input(
    spark, given_dir, given
):
    sales = (
        filter_training_sales(given("wh_sales"))
        .select("quantity", "discount", "revenue")
        .toPandas()
        .astype(float)
    )
    input_stats = (
        sales.groupby(["quantity", "discount"])
        .revenue.agg(["mean", "size"])
        .reset_index()
    )
    responses = (
        revenue.serve_revenue_requests(spark, given_dir)
        .join(given("score_requests"), "request_id")
        .toPandas()
    )
    assert (
        len(responses)
        == given("score_requests").where("endpoint = 'predict_sales'").count()
    )
    assert (
        (responses.status == "ok")
        == np.isfinite(responses.quantity + responses.discount)
    ).all()
    assert ((responses.status == "ok") == responses.predicted_revenue.notna()).all()
    frequent = responses.merge(input_stats[input_stats["size"] >= 100])
    assert (
        len(frequent)
        and (
            (frequent.predicted_revenue - frequent["mean"]).abs()
            < sales.revenue.std() / 20
        ).all()
    )


def test_category_error_metrics_match_row_level_predictions(spark, given_dir, given):
    sales = filter_training_sales(given("wh_sales"))
    pdf = (
        fit_revenue_model(sales)
        .predict(sales)
        .join(given("wh_products"), "product_id", "left")
        .toPandas()
    )
    errors = dict(
        list(
            (pdf.predicted_revenue - pdf.revenue.astype(float)).groupby(
                pdf.category.fillna("none")
            )
        )
    )
    report = (
        revenue.revenue_errors_by_category(spark, given_dir)
        .fillna("none", "category")
        .collect()
    )
    assert len(report) == len(errors)
    for row in report:
        group_errors = errors[row.category]
        expected = (
            len(group_errors),
            group_errors.mean(),
            group_errors.abs().mean(),
            (group_errors**2).mean() ** 0.5,
        )
        assert (row.sale_count, row.mean_error, row.mae, row.rmse) == pytest.approx(
            expected
        )
