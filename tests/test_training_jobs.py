"""End-to-end training job tests, from source tables to output files, evaluated on held-out data."""

import json

import numpy as np
import pandas as pd
import pytest
from loanloom.plans.matrices import build
from loanloom.plans.training import baseline
from loanloom.sources.schemas import DAYS_SENTINEL
from tests.support import (
    pairwise_auc,
    read_pandas,
    run_reference_query,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def outside_auc(small_dir):
    """Return the AUC of one external score. Models may score somewhat lower on so few rows."""
    applications = read_pandas(small_dir, "application_train")
    return pairwise_auc(applications.target, applications.ext_score_2)


@pytest.fixture(scope="module")
def matrix_dir(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("matrix")
    build.feature_matrix_full(spark, small_dir, output_dir)
    return output_dir


def read_applicants(source_dir, profile):
    features = run_reference_query(
        source_dir, f"application_features_{profile}"
    ).to_pandas()
    return features.set_index("sk_id_curr").sort_index()


def read_csv_folder(folder):
    return pd.concat(pd.read_csv(path) for path in folder.glob("*.csv"))


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_baseline_coefficients_match_proximal_gradient_descent(spark, folder, request):
    folder = request.getfixturevalue(folder)
    applications = read_pandas(folder, "application_train")
    raw_features = applications[list(baseline.CORE_COLUMNS)]
    raw_features = raw_features.replace({"days_employed": {DAYS_SENTINEL: np.nan}})
    scaled_features = (
        ((raw_features - raw_features.mean()) / raw_features.std()).fillna(0).values
    )
    weights = np.zeros(scaled_features.shape[1])
    intercept = 0.0
    for _ in range(3000):
        errors = (
            1 / (1 + np.exp(-scaled_features @ weights - intercept))
            - applications.target.values
        )
        updated_weights = (
            weights - scaled_features.T @ errors / len(errors) - 0.01 * weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.001, 0
        )
        intercept -= errors.mean()

    fitted_params = baseline.linear_model_fit(spark, folder).toPandas()
    np.testing.assert_allclose(
        fitted_params.coefficient, [*weights, intercept], atol=2e-4
    )
    np.testing.assert_allclose(fitted_params.centre, [*raw_features.mean(), np.nan])
    np.testing.assert_allclose(fitted_params.spread, [*raw_features.std(), np.nan])
