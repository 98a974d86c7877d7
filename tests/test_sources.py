import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loanloom.plans.ingest import loading
from loanloom.plans.matrices.build import feature_matrix_compact
from loanloom.plans.rollups.full import credit_card_features_full
from loanloom.sources import csv_files, deliveries
from loanloom.sources.csv_files import HeaderMismatch, read_csv, write_csv
from loanloom.sources.folder import SourceFolder, Sources
from loanloom.sources.schemas import SCHEMAS
from loanloom.streaming.histories import stream_card_status_shares
from tests.support import (
    assert_matches_reference,
    make_df,
    collect_sorted_tuples,
    values,
)

# Synthetic strings covering the cases that CSV dialects tend to corrupt.
EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a,b",
    'say "x"',
    '"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#1",
    "工房",
]


@pytest.fixture
def pair(spark):
    return StructType.fromDDL("id bigint, amount double")


@pytest.fixture(scope="module")
def csv_dir(spark, rough_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("csv"))
    loading.export_sources(spark, rough_dir, output_dir)
    return output_dir


def write_text_file(folder: Path, text: str, name: str = "rows.csv") -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    rows = [
        (2**63 - 1 - i, text, numbers[i % 5])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ] * 2
    original_df = make_df(spark, "id bigint, text string, number double", rows)
    write_csv(original_df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "out"), original_df.schema)
    ) == collect_sorted_tuples(original_df)


@pytest.mark.parametrize("multiline", [False, True])
def test_large_file_is_split_unless_multiline_is_enabled(
    spark, tmp_path, configure, multiline
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    texts = [
        text
        for text in EDGE_CASE_STRINGS
        if multiline or not set(text or "") & set("\r\n")
    ]
    original_df = make_df(spark, "id bigint, text string", enumerate(texts * 20))
    write_csv(original_df.coalesce(1), str(tmp_path / "out"))
    loaded_df = read_csv(
        spark, str(tmp_path / "out"), original_df.schema, multiline=multiline
    )
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(original_df)
    assert (loaded_df.rdd.getNumPartitions() == 1) == multiline


@pytest.mark.parametrize("n_copies", [1, 2000])
@pytest.mark.parametrize(
    "multiline, lines",
    [(False, "1,Active\r\n\n \n2,Closed\n"), (True, "1,Active\n\n2,Closed\n")],
    ids=["mixed line ends and blank lines", "an empty line"],
)
def test_parsed_values_are_independent_of_file_size(
    spark, tmp_path, configure, multiline, lines, n_copies
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    path = write_text_file(tmp_path, "ID,STATE\n" + lines * n_copies)
    df = read_csv(spark, path, multiline=multiline)
    assert (
        collect_sorted_tuples(df)
        == [(1, "Active")] * n_copies + [(2, "Closed")] * n_copies
    )


def test_batch_and_streaming_jobs_accept_extra_columns_and_keep_declared_types(
    spark, tmp_path
):
    header = ",".join([*SCHEMAS["credit_card_balance"].names, "Fee", "Brand", "Unused"])
    lines = [
        f"1,1,-1,5,,,,,,,,Open,{extra_fields}," for extra_fields in ("1,a", "2.5,b")
    ]
    write_text_file(tmp_path, "\n".join([header, *lines]), "credit_card_balance.csv")
    credit_card_features_full(spark, tmp_path, tmp_path)
    (row,) = spark.read.parquet(f"{tmp_path}/credit_card_features").collect()
    assert (row.credit_card_fee_mean, row.credit_card_brand_a_mean) == (1.75, 0.5)
    assert row.credit_card_unused_max is None and isinstance(
        row.credit_card_balance_max, float
    )
    single_line_source = SourceFolder(tmp_path, multiline=False)
    assert collect_sorted_tuples(
        stream_card_status_shares(spark, single_line_source)
    ) == [(1, "Open", 2, 1.0)]
    with pytest.raises(HeaderMismatch, match="fee"):
        Sources(spark, SourceFolder(tmp_path, further_columns=False))[
            "credit_card_balance"
        ]


def test_header_is_matched_by_name_ignoring_case_and_line_endings(
    spark, tmp_path, pair
):
    path = write_text_file(tmp_path, "Amount,ID\r\n2.5,1\r\nNaN,2\r\n")
    assert collect_sorted_tuples(read_csv(spark, path, pair)) == [(1, 2.5), (2, None)]


@pytest.mark.parametrize(
    "header", ["ID", "ID,PRICE", "ID,AMOUNT,MORE", "ID,ID", "1,2.5"]
)
def test_header_mismatch_raises(spark, tmp_path, pair, header):
    with pytest.raises(HeaderMismatch):
        read_csv(spark, write_text_file(tmp_path, f"{header}\n"), pair)


def test_header_mismatch_in_subsequent_file_fails_the_read(spark, tmp_path, pair):
    write_text_file(tmp_path, "ID,AMOUNT\n" + "1,2\n" * 50, "a.csv")
    write_text_file(tmp_path, "AMOUNT,ID\n3,4\n", "b.csv")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), pair).collect()


def test_type_mismatch_fails_the_read(spark, tmp_path, pair):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(
            spark, write_text_file(tmp_path, "ID,AMOUNT\n1,many\n"), pair
        ).collect()


def test_schema_inference_loads_files_with_undeclared_columns(spark, tmp_path):
    write_text_file(
        tmp_path, "SK_ID_CURR,FEE,KIND\n5000000000,1.5,a\n2,,\n", "POS_CASH_balance.csv"
    )
    df = Sources(spark, SourceFolder(tmp_path, infer_schema=True))["pos_cash_balance"]
    assert df.dtypes == [
        ("sk_id_curr", "bigint"),
        ("fee", "double"),
        ("kind", "string"),
    ]
    assert collect_sorted_tuples(df) == [(2, None, None), (5000000000, 1.5, "a")]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau"):
        Sources(spark, tmp_path)["bureau"]


def test_loaded_tables_match_source_control_totals(spark, csv_dir, rough_dir, tmp_path):
    assert_matches_reference(
        loading.load_sources(spark, csv_dir, tmp_path), rough_dir, "control_totals"
    )
    assert (
        Sources(spark, tmp_path)["bureau"].schema
        == Sources(spark, rough_dir)["bureau"].schema
    )


def test_batch_and_streaming_jobs_read_csv_directly(spark, csv_dir, rough_dir):
    for job in (feature_matrix_compact, stream_card_status_shares):
        assert_matches_reference(job(spark, csv_dir), rough_dir, job.__name__)


# Synthetic CSV delivery lines and their expected outcomes. Most are deliberately malformed.
LINE_OUTCOMES = {
    "": "skipped",
    "ID,N,X,NOTE": "skipped",
    "1,2,3.5,plain": "accepted",
    '"1","-007","1E+2","a ""b"", c"': "accepted",
    '9223372036854775807,-2147483648,,""': "accepted",
    '1,,1e-999,""""': "accepted",
    '1,2,3,"' + 'long, ""text"" ' * 20_000 + '"': "accepted",
    '1,2,3,"open': "bad_quotes",
    '1,2,3,mid"dle': "bad_quotes",
    '1,2,3,"a"b': "bad_quotes",
    '1,2, "3"': "bad_quotes",
    " ": "field_count",
    "1,2,3": "field_count",
    "1,x,3,a,": "field_count",
    "id,n,x,note": "bad_number",
    "1,2147483648,3,a": "bad_number",
    "9223372036854775808,2,3,a": "bad_number",
    "1,2.0,3,a": "bad_number",
    "1, 2,3,a": "bad_number",
    "1,+2,3,a": "bad_number",
    "1,2\n,3,a": "bad_number",
    "1,٢,3,a": "bad_number",
    "1,2,.5,a": "bad_number",
    "1,2,5.,a": "bad_number",
    "1,2,5d,a": "bad_number",
    "1,2,NaN,a": "bad_number",
    ",2,1e999,a": "bad_number",
    '"",2,3,a': "missing_key",
}


@pytest.fixture
def layout(spark):
    schema = StructType.fromDDL("id bigint, n int, x double, note string")
    return deliveries.RecordLayout(schema, required=["id"])


def make_lines_df(spark, lines):
    rows = [(line_id, "f", text) for line_id, text in enumerate(lines)]
    return make_df(spark, "line_id bigint, file_name string, line_text string", rows)


def test_line_validation_reports_first_failed_check(spark, layout):
    validated_df = deliveries.validate_lines(
        make_lines_df(spark, LINE_OUTCOMES), layout
    )
    assert dict(validated_df.select("line_text", "outcome").collect()) == LINE_OUTCOMES
    accepted_df = deliveries.get_accepted_rows(validated_df).select(layout.schema.names)
    assert [tuple(row) for row in accepted_df.take(4)] == [
        (1, 2, 3.5, "plain"),
        (1, -7, 100.0, 'a "b", c'),
        (2**63 - 1, -(2**31), None, None),
        (1, None, 0.0, '"'),
    ]


def test_single_value_widens_inferred_column_type(spark, layout):
    lines_df = make_lines_df(
        spark, ["1,1,1,", "2147483648,1e3,word,", "too,few", '1,"open,1,1']
    )
    assert collect_sorted_tuples(
        deliveries.infer_types(lines_df, layout).drop("file_name")
    ) == [
        ("id", 2, "bigint"),
        ("n", 2, "double"),
        ("note", 0, "string"),
        ("x", 2, "string"),
    ]


def test_quarantined_rows_match_reported_rejection_counts(spark, small_dir, tmp_path):
    loading.bureau_csv_ingest(spark, small_dir, tmp_path)
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    report_pdf = loading.bureau_csv_load_report(spark, small_dir).toPandas()
    assert rejected_df.columns == ["line_id", "file_name", "line_text", "reason"]
    reasons = values(rejected_df, "reason")
    for reason in deliveries.REJECTION_REASONS:
        assert reasons.count(reason) == report_pdf[f"n_{reason}"].sum() > 0


@pytest.mark.parametrize(
    "line_end, last_line, is_split",
    [
        ("\n", '200,"a, ""b"""', True),
        ("\r\n", '200,""', True),
        ("\n", "", True),
        ("\n", '200,"a\n201,b"', False),
        ("\n", '200,"a\rb"', False),
    ],
)
def test_large_file_is_split_unless_multiline_values_are_detected(
    spark, tmp_path, configure, monkeypatch, line_end, last_line, is_split
):
    lines = ["ID,NOTE", *(f"{i},note {i}" for i in range(200)), last_line, ""]
    path = write_text_file(tmp_path, line_end.join(lines))
    configure("spark.sql.files.maxPartitionBytes", "500")
    baseline_df = read_csv(spark, path)
    monkeypatch.setattr(csv_files, "_LARGE_FILE_BYTES", 500)
    large_df = read_csv(spark, path)
    assert (large_df.rdd.getNumPartitions() > 1) == is_split
    assert (large_df.schema, collect_sorted_tuples(large_df)) == (
        baseline_df.schema,
        collect_sorted_tuples(baseline_df),
    )


def test_large_partition_is_written_as_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_CELLS_PER_FILE", 50)
    df = spark.range(100, numPartitions=1).withColumn("note", lit("a\nb"))
    write_csv(df, path := f"{tmp_path}/rows.csv")
    loaded_df = read_csv(spark, path, df.schema)
    assert len(loaded_df.inputFiles()) == 4
    assert collect_sorted_tuples(loaded_df) == collect_sorted_tuples(df)
