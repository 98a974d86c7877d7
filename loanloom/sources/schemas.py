"""Names, schemas and conventions of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
TARGET = "target"

# ID and label columns, which must never be used as model features.
NON_FEATURE_COLUMNS = (TARGET, APPLICANT_ID, CREDIT_ID, LOAN_ID, "index")

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES
TREE_TABLES = ("saved_models", "saved_splits", "saved_leaves")

EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")

# Sentinel value for a missing day offset, and the columns that use it.
DAYS_SENTINEL = 365243
SENTINEL_COLUMNS = {
    "application_train": ("days_employed",),
    "application_test": ("days_employed",),
    "previous_application": (
        "days_first_drawing",
        "days_first_due",
        "days_last_due_1st_version",
        "days_last_due",
        "days_termination",
    ),
}

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ordered (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_APPLICATION_FIELDS = (
    (_STRING, "code_gender flag_own_car flag_own_realty"),
    (
        _STRING,
        "contract_type segment education family_status occupation employer_sector",
    ),
    (_INT, "cnt_children"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price days_birth"),
    (_INT, "days_employed"),
    (_DOUBLE, "days_registration days_id_publish days_last_phone_change own_car_age"),
    (_INT, "region_rating"),
    (_DOUBLE, "home_area home_age"),
    (_INT, "cnt_enquiries"),
    (_DOUBLE, " ".join(EXTERNAL_SCORES)),
    (_INT, "flag_contact flag_work_phone flag_home_phone flag_email"),
    (_INT, " ".join(f"flag_document_{number}" for number in range(2, 22))),
)

SCHEMAS = {
    "application_train": _build_schema(
        (_BIGINT, APPLICANT_ID), (_INT, TARGET), *_APPLICATION_FIELDS
    ),
    "application_test": _build_schema((_BIGINT, APPLICANT_ID), *_APPLICATION_FIELDS),
    "bureau": _build_schema(
        (_BIGINT, f"{CREDIT_ID} {APPLICANT_ID}"),
        (_STRING, "credit_active credit_currency credit_type"),
        (_DOUBLE, "days_credit days_credit_enddate days_credit_update"),
        (_INT, "credit_day_overdue cnt_credit_prolong"),
        (_DOUBLE, "amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt"),
        (_DOUBLE, "amt_credit_sum_limit amt_credit_sum_overdue amt_annuity"),
    ),
    "bureau_balance": _build_schema(
        (_BIGINT, CREDIT_ID), (_INT, "months_balance"), (_STRING, "status")
    ),
    "bureau_csv_lines": _build_schema(
        (_BIGINT, "line_id"), (_STRING, "file_name line_text")
    ),
    "previous_application": _build_schema(
        (_BIGINT, f"{LOAN_ID} {APPLICANT_ID}"),
        (
            _STRING,
            "name_contract_status contract_type loan_purpose goods_category channel",
        ),
        (
            _DOUBLE,
            "amt_application amt_credit amt_annuity amt_down_payment amt_goods_price",
        ),
        (_DOUBLE, "rate_down_payment cnt_payment"),
        (_INT, "hour_appr_process_start days_decision"),
        (_DOUBLE, " ".join(SENTINEL_COLUMNS["previous_application"])),
    ),
    "pos_cash_balance": _build_schema(
        (_BIGINT, f"{APPLICANT_ID} {LOAN_ID}"),
        (_INT, "months_balance"),
        (_DOUBLE, "cnt_instalment"),
        (_INT, "sk_dpd sk_dpd_def"),
        (_STRING, "status"),
    ),
    "installments_payments": _build_schema(
        (_BIGINT, f"{APPLICANT_ID} {LOAN_ID}"),
        (_DOUBLE, "num_instalment_version"),
        (_INT, "num_instalment_number"),
        (_DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
    "credit_card_balance": _build_schema(
        (_BIGINT, f"{APPLICANT_ID} {LOAN_ID}"),
        (_INT, "months_balance"),
        (_DOUBLE, "balance credit_limit drawings"),
        (_INT, "cnt_drawings"),
        (_DOUBLE, "minimum_due payment"),
        (_INT, "sk_dpd sk_dpd_def"),
        (_STRING, "status"),
    ),
    "saved_models": _build_schema(
        (_BIGINT, "model_id run_id"),
        (_STRING, "preset"),
        (_INT, "fold best_round"),
        (_DOUBLE, "base_margin"),
    ),
    "saved_splits": _build_schema(
        (_BIGINT, "split_id model_id"),
        (_INT, "round_no node_no"),
        (_STRING, "feature"),
        (_DOUBLE, "threshold"),
        (BooleanType(), "missing_left"),
    ),
    "saved_leaves": _build_schema(
        (_BIGINT, "leaf_id model_id"),
        (_INT, "round_no node_no"),
        (_DOUBLE, "leaf_value"),
    ),
}
