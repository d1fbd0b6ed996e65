"""Tests for the credit models against in-memory reference fits, and for the boosted model's invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowcast.models.linear import LinearModel
from rowcast.models.logistic import SLIGHT_PENALTY
from rowcast.plans.credit import limit_models, queries, queries_sql
from rowcast.plans.credit.accounts import (
    AGE_EDGES,
    CATEGORY_CODE_COLUMNS,
    DEFAULT_FLAG,
    FEATURES,
    LABEL,
    split_accounts,
)
from rowcast.plans.credit.forecasts import compute_scenario_impact
from rowcast.plans.sql_parts import key_hash
from rowcast.sources.parquet import read_source
from tests.exact_fits import (
    ReferenceLogisticRegression,
    fit_least_squares,
    compute_regression_metrics,
)
from tests.support import assert_same_rows, run_sql


def load_train_test_split(data_dir):
    split = run_sql(data_dir, queries_sql.SPLIT_TABLE).df().set_index("id").sort_index()
    return split[split.is_train], split[~split.is_train]


def to_indexed_pandas(df, *index_cols):
    return df.toPandas().set_index(list(index_cols), verify_integrity=True).sort_index()


def test_linear_evaluation(spark, folder):
    train, test = (
        subset[subset[LABEL].notna()] for subset in load_train_test_split(folder)
    )
    r_squared, mae, rmse = compute_regression_metrics(
        test[LABEL], fit_least_squares(train, LABEL, FEATURES)[0](test)
    )
    expected = (len(test), round(r_squared, 4), round(mae, 2), round(rmse, 2))
    assert queries.linear_evaluation(spark, folder).first() == expected


def test_errors_by_age_band(spark, folder):
    train, test = load_train_test_split(folder)
    test = test[test[LABEL].notna()]
    errors = fit_least_squares(train, LABEL, FEATURES)[0](test) - test[LABEL]
    result = to_indexed_pandas(queries.error_by_age_band(spark, folder), "age_group")
    assert set(result.index) == {"under 30", "30-39", "40-49", "50-59", "60+", "all"}
    for group, mask in {
        "under 30": test.age < 30,
        "60+": ~(test.age < 60),
        "all": errors.notna(),
    }.items():
        group_errors = errors[mask]
        expected = [
            len(group_errors),
            test[LABEL][mask].mean(),
            group_errors.mean(),
            group_errors.abs().mean(),
            (group_errors**2).mean() ** 0.5,
        ]
        np.testing.assert_allclose(result.loc[group], expected, rtol=1e-6)


def test_cross_validation_excludes_test_fold_from_training(spark, folder):
    labelled_sql = f"SELECT *, {key_hash('id')} % 5 AS fold FROM ({queries_sql.PREPARED_TABLE}) WHERE {LABEL} IS NOT NULL"
    accounts = run_sql(folder, labelled_sql).df()
    result = to_indexed_pandas(queries.cross_validation(spark, folder), "fold")
    assert list(result.index) == [0, 1, 2, 3, 4]
    for fold, test in accounts.groupby("fold"):
        train = accounts[accounts.fold != fold]
        r_squared, mae, rmse = compute_regression_metrics(
            test[LABEL], fit_least_squares(train, LABEL, FEATURES)[0](test)
        )
        np.testing.assert_allclose(
            result.loc[fold], [len(train), len(test), r_squared, mae, rmse], 1e-6, 1e-4
        )


def test_forward_selection_matches_refitting_every_candidate(spark, folder):
    train, test = (
        subset[subset[LABEL].notna()] for subset in load_train_test_split(folder)
    )

    def compute_r_squared(features, eval_df):
        return compute_regression_metrics(
            eval_df[LABEL], fit_least_squares(train, LABEL, features)[0](eval_df)
        )[0]

    def find_best_feature(selected):
        return max(
            (compute_r_squared([*selected, name], train), name)
            for name in FEATURES
            if name not in selected
        )

    steps = queries.forward_selection(spark, folder).collect()
    selected = []
    for step in steps:
        train_r_squared, feature = find_best_feature(selected)
        selected.append(feature)
        assert tuple(step) == (
            len(selected),
            feature,
            pytest.approx(train_r_squared),
            pytest.approx(compute_r_squared(selected, test)),
        )
    assert min(np.diff([0, *[step.train_r_squared for step in steps]])) >= 0.001
    assert find_best_feature(selected)[0] - steps[-1].train_r_squared < 0.001


# Outliers in the "awkward" dataset make the labels separable, so it has no finite optimum without regularisation.
@pytest.mark.parametrize(
    ("folder", "penalty"),
    [("usual", 1e-10), ("awkward", SLIGHT_PENALTY)],
    indirect=["folder"],
)
def test_default_classifier_is_close_to_converged_reference(spark, folder, penalty):
    train, test = load_train_test_split(folder)
    features = [LABEL, *[name for name in FEATURES if name != DEFAULT_FLAG]]
    reference_model = ReferenceLogisticRegression(
        train[train[DEFAULT_FLAG].isin([0, 1])], DEFAULT_FLAG, features, [], penalty
    )
    result = to_indexed_pandas(queries.default_classifier(spark, folder), "id")
    assert list(result.index) == list(test.index)
    assert np.abs(result.probability - reference_model.probability(test)).mean() < 0.001
    assert (result.predicted_default == (result.probability >= 0.5)).all()


@pytest.fixture(scope="module")
def split(spark, usual):
    return split_accounts(read_source(spark, usual, queries.ACCOUNTS))


@pytest.fixture(scope="module")
def boosted(split):
    return limit_models.fit_boosted_limit_model(split)


def test_boosting_stops_early_when_improvement_is_below_threshold(spark, awkward):
    history = queries.boosting_history(spark, awkward).toPandas()
    assert (
        list(history.round_no) == list(range(len(history)))
        and (history.trees == 4 * history.round_no).all()
    )
    assert (
        history.fit_rows + history.validation_rows
        == load_train_test_split(awkward)[0][LABEL].count()
    ).all()
    assert list(history.kept) == [True] * (len(history) - 1) + [False]
    assert list(history.kept[1:]) == list(
        history.validation_mse.pct_change()[1:] <= -0.01
    )


def test_boosted_model_error_matches_last_accepted_round(split, boosted):
    last_accepted = boosted.history[-2]
    assert boosted.model.tree_count == last_accepted.trees
    scored_df = boosted.model.score(split.where("is_train"), "predicted")
    squared_error = scored_df.selectExpr(f"sum(pow(predicted - {LABEL}, 2))").first()[0]
    assert squared_error == pytest.approx(
        last_accepted.fit_rows * last_accepted.fit_mse
        + last_accepted.validation_rows * last_accepted.validation_mse
    )


def test_holdout_labels_do_not_leak_into_boosted_fit(split, boosted):
    masked_df = split.withColumn(
        LABEL, F.when(F.col("is_train"), F.col(LABEL)).otherwise(-1.0)
    )
    history = limit_models.fit_boosted_limit_model(masked_df).history
    np.testing.assert_allclose(history, boosted.history)


def test_scenario_impact_compares_both_models(spark, awkward):
    result = to_indexed_pandas(
        queries.scenario_impact(spark, awkward), "scenario", "model"
    )
    train, test = load_train_test_split(awkward)
    predict, _ = fit_least_squares(train, LABEL, FEATURES)
    for scenario, scenario_accounts in (
        run_sql(awkward, queries_sql.SCENARIO_TABLE)
        .df()
        .sort_values("id")
        .groupby("scenario")
    ):
        baseline = predict(test)
        forecast = predict(scenario_accounts)
        change_counts = [
            (forecast - baseline > 0.01).sum(),
            (baseline - forecast > 0.01).sum(),
        ]
        np.testing.assert_allclose(
            result.loc[scenario, "linear"],
            [len(test), baseline.mean(), forecast.mean(), *change_counts],
        )
    unchanged = result.loc["as_is", "boosted"]
    assert (unchanged.raised, unchanged.lowered, unchanged.mean_forecast) == (
        0,
        0,
        unchanged.mean_base,
    )
    assert unchanged.mean_base == pytest.approx(predict(test).mean(), rel=0.05)


def test_reports_return_zero_count_rows_for_empty_holdout(spark, empty, small):
    with pytest.warns(UserWarning, match="no training row"):
        assert queries.error_by_age_band(spark, empty).collect() == [
            ("all", 0, None, None, None, None)
        ]
    accounts_df = read_source(spark, empty, queries.ACCOUNTS)
    scenarios_df = read_source(spark, small, queries.SCENARIOS)
    models = {"linear": LinearModel(LABEL, 1.0, ["age"], [30.0], [2.0])}
    expected = [
        (row.scenario, "linear", 0, None, None, 0, 0) for row in scenarios_df.collect()
    ]
    assert_same_rows(
        compute_scenario_impact(
            models, split_accounts(accounts_df), scenarios_df
        ).collect(),
        expected,
    )


def test_categorical_regressors_match_one_hot_least_squares_and_outperform_ordinal_encoding(
    spark, usual
):
    train, test = load_train_test_split(usual)
    accounts = pd.concat([train, test])
    categories = (
        accounts[CATEGORY_CODE_COLUMNS]
        .astype(str)
        .assign(band=np.searchsorted(AGE_EDGES, accounts.age, "right").astype(str))
    )
    encoded = accounts.drop(columns=[*CATEGORY_CODE_COLUMNS, "is_train"]).join(
        pd.get_dummies(categories)
    )
    predict, _ = fit_least_squares(
        encoded.loc[train.index], LABEL, [name for name in encoded if name != LABEL]
    )
    result = to_indexed_pandas(queries.categorical_regressors(spark, usual), "id")
    np.testing.assert_allclose(
        result.linear_prediction, predict(encoded.loc[test.index]), rtol=1e-6, atol=0.01
    )
    ordinal_rmse = compute_regression_metrics(
        test[LABEL], fit_least_squares(train, LABEL, FEATURES)[0](test)
    )[2]
    for prediction in (result.linear_prediction, result.boosted_prediction):
        assert (
            prediction.notna().all()
            and compute_regression_metrics(test[LABEL], prediction)[2] < ordinal_rmse
        )


def test_branch_effects_match_least_squares_with_branch_dummies(spark, folder):
    train = load_train_test_split(folder)[0].dropna(subset=LABEL)
    branches = run_sql(
        folder, "SELECT id, coalesce(branch_id, -1) AS branch FROM credit_accounts"
    )
    branch_by_account = branches.df().set_index("id").branch
    dummies = pd.get_dummies(branch_by_account[train.index])
    predict, _ = fit_least_squares(train.join(dummies), LABEL, [*FEATURES, *dummies])
    average_accounts = pd.get_dummies(dummies.columns).reindex(
        columns=[*FEATURES, *dummies]
    )
    result = to_indexed_pandas(
        queries.branch_effects(spark, folder).fillna({"branch_id": -1}), "branch_id"
    )
    assert list(result.train_rows) == list(dummies.sum())
    np.testing.assert_allclose(
        result.adjusted_limit, predict(average_accounts), atol=1e-6 * train[LABEL].std()
    )
    assert np.average(result.effect, weights=result.train_rows) == pytest.approx(
        0, abs=0.01
    )
