"""Tests for the tables and metadata that the feature matrix jobs persist."""

import numpy as np
import pandas as pd
import pytest

from loanloom.features import matrix
from loanloom.features.catalog import Catalog
from loanloom.features.staged import StagedMatrix
from loanloom.functions.names import clean_name
from loanloom.plans.matrices import build, examine
from loanloom.plans.rollups.full import bureau_features_full
from loanloom.sources.folder import Sources
from loanloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    HISTORY_TABLES,
)
from tests.support import (
    Stopped,
    assert_matches_reference,
    assert_same_rows,
    read_pandas,
    stop_before_publishing,
    make_df,
)


@pytest.fixture(scope="module")
def built(spark, rough_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("matrix")
    build.feature_matrix_full(spark, rough_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def stored(spark, built):
    return build.load_full_matrix_rows(spark, built)


def test_labelled_and_unlabelled_partitions_share_schema(spark, built):
    labelled_df = spark.read.parquet(f"{built}/matrix_full/side=labelled")
    unlabelled_df = spark.read.parquet(f"{built}/matrix_full/side=unlabelled")
    assert labelled_df.schema == unlabelled_df.schema
    assert labelled_df.where("target IS NULL").isEmpty()
    assert unlabelled_df.where("target IS NOT NULL").isEmpty()
    assert all(name == clean_name(name) for name in labelled_df.columns)


def test_empty_partition_is_written_with_schema(spark, tmp_path):
    df = make_df(spark, "sk_id_curr bigint, target int", [(1, 0)])
    assert matrix.write_matrix(df, f"{tmp_path}/m").count() == 1
    assert spark.read.parquet(f"{tmp_path}/m/side=unlabelled").schema == df.schema


def test_category_share_columns_match_pandas(spark, rough_dir, built, stored):
    matrix_pdf = stored.toPandas().set_index(APPLICANT_ID)
    sources = {name: read_pandas(rough_dir, name) for name in HISTORY_TABLES}
    sources["application"] = pd.concat(
        read_pandas(rough_dir, name).astype(object) for name in APPLICATION_TABLES
    )
    applicant_by_credit = sources["bureau"].set_index(CREDIT_ID)[APPLICANT_ID]
    entries = Catalog.load(spark, f"{built}/matrix_full_catalog.json").entries
    assert matrix_pdf.shape[1] == 1 + 211 + len(entries)
    for entry in entries:
        source_pdf = sources[entry.source_name]
        column = source_pdf[entry.column_name]
        mask = column.isna() if entry.category is None else column == entry.category
        if entry.source_name == "bureau_balance":
            shares = (
                mask.groupby(source_pdf[CREDIT_ID].values)
                .mean()
                .groupby(applicant_by_credit)
                .mean()
            )
        else:
            shares = mask.groupby(source_pdf[APPLICANT_ID].values).mean()
        np.testing.assert_allclose(
            matrix_pdf[entry.final_name], shares.reindex(matrix_pdf.index)
        )


@pytest.mark.parametrize("folder", ["small_dir", "rough_dir"])
def test_only_colliding_column_names_get_a_suffix(spark, folder, request):
    folder = request.getfixturevalue(folder)
    catalog_df = build.feature_name_catalog(spark, folder)
    assert_matches_reference(
        catalog_df.drop("final_name"), folder, "level_column_names"
    )
    entries = catalog_df.collect()
    assert len({entry.final_name.lower() for entry in entries}) == len(entries)
    assert any(entry.clashes for entry in entries)
    for entry in entries:
        assert entry.final_name.startswith(entry.clean_name)
        assert (entry.final_name != entry.clean_name) == entry.clashes


def test_standalone_block_schema_is_subset_of_matrix_schema(
    spark, rough_dir, stored, tmp_path
):
    bureau_features_full(spark, rough_dir, tmp_path)
    block_df = spark.read.parquet(f"{tmp_path}/bureau_features")
    assert len(block_df.columns) > 61
    assert set(block_df.dtypes) < set(stored.dtypes)


def test_screening_drops_columns_with_infinite_values(spark, built, stored, tmp_path):
    findings = examine.infinite_column_screen(spark, built, tmp_path).collect()
    screened_pdf = matrix.read_matrix(spark, f"{tmp_path}/matrix_finite").toPandas()
    dropped_columns = {finding.column_name for finding in findings if finding.dropped}
    assert (
        dropped_columns
        and set(stored.columns) - set(screened_pdf.columns) == dropped_columns
    )
    assert len(screened_pdf) == stored.count()
    assert not np.isinf(screened_pdf.astype(float)).any(axis=None)


def test_resume_rebuilds_only_uncommitted_stages(spark, rough_dir, stored, tmp_path):
    sources = Sources(spark, rough_dir)
    with stop_before_publishing("/credit_card/commits/"), pytest.raises(Stopped):
        StagedMatrix(sources, tmp_path).build()
    resumed = StagedMatrix(sources, tmp_path)
    resumed.build()
    second_run_stages = {
        row.stage for row in resumed.shapes().where("built_in_run = 2").collect()
    }
    assert second_run_stages == {"credit_card", "matrix"}
    assert len(list(tmp_path.glob("bureau/data/*"))) == 1
    assert_same_rows(resumed.read(), stored)
