"""Current application features. All are row-level transformations, so no shuffle is needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from loanloom.features.catalog import Catalog
from loanloom.functions.arithmetic import encode_binary, ratio, smoothed_ratio
from loanloom.functions.rowwise import row_sum, with_row_kurtosis
from loanloom.operators.cleaning import exclude_value, sentinel_to_null
from loanloom.operators.columns import columns_matching
from loanloom.operators.combine import union_tables
from loanloom.operators.encoding import with_indicators
from loanloom.sources.folder import Sources
from loanloom.sources.schemas import APPLICATION_TABLES, DAYS_SENTINEL, SENTINEL_COLUMNS

_UNKNOWN_GENDER = "XNA"

# Binary string columns and the values encoded as 1 and 0, respectively.
BINARY_COLUMNS = {
    "code_gender": ("M", "F"),
    "flag_own_car": ("Y", "N"),
    "flag_own_realty": ("Y", "N"),
}

# Ratio features as (numerator, denominator). Car age is in years; other durations are in days.
_RATIOS = {
    "annuity_credit_ratio": ("amt_annuity", "amt_credit"),
    "credit_goods_price_ratio": ("amt_credit", "amt_goods_price"),
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "employed_to_birth_ratio": ("days_employed", "days_birth"),
    "own_car_birth_ratio": ("own_car_age * 365", "days_birth"),
    "own_car_employed_ratio": ("own_car_age * 365", "days_employed"),
    "registration_to_birth_ratio": ("days_registration", "days_birth"),
    "phone_change_to_birth_ratio": ("days_last_phone_change", "days_birth"),
    "phone_change_to_registration": ("days_last_phone_change", "days_registration"),
    "id_publish_to_registration": ("days_id_publish", "days_registration"),
}
_SMOOTHED_RATIOS = {
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "income_divide_by_child": ("amt_income_total", "cnt_children"),
}

_DOCUMENT_FLAG_PREFIX = "flag_document_"
_DROPPED_DOCUMENT_FLAGS = [
    f"{_DOCUMENT_FLAG_PREFIX}{number}" for number in range(2, 22) if number != 3
]


def read_all_applications(sources: Sources) -> DataFrame:
    """Union the labelled and unlabelled applications. Unlabelled rows have a null target."""
    return union_tables(sources.tables(APPLICATION_TABLES).values())


def filter_eligible(applications: DataFrame, *, keep_unknown: bool = True) -> DataFrame:
    """Filter out applications with an undisclosed gender (``XNA``)."""
    return exclude_value(
        applications, "code_gender", _UNKNOWN_GENDER, keep_null=keep_unknown
    )


def nullify_placeholders(applications: DataFrame) -> DataFrame:
    return sentinel_to_null(
        applications, DAYS_SENTINEL, SENTINEL_COLUMNS["application_train"]
    )


def select_category_source(applications: DataFrame) -> DataFrame:
    """Select the rows and columns used to fit the full profile's one-hot encoding."""
    return filter_eligible(applications).drop(*BINARY_COLUMNS)


def _with_ratios(
    applications: DataFrame, *, keep_unknown: bool, infinite: bool
) -> DataFrame:
    binary_exprs = {
        name: encode_binary(col(name), *values, keep_unknown=keep_unknown)
        for name, values in BINARY_COLUMNS.items()
    }
    ratio_exprs = {
        name: divide(expr(numerator), expr(denominator), infinite=infinite)
        for divide, ratios in ((ratio, _RATIOS), (smoothed_ratio, _SMOOTHED_RATIOS))
        for name, (numerator, denominator) in ratios.items()
    }
    cleaned_df = nullify_placeholders(
        filter_eligible(applications, keep_unknown=keep_unknown)
    )
    return cleaned_df.withColumns(binary_exprs).withColumns(ratio_exprs)


def _with_flag_sum(df: DataFrame, *, skip_nulls: bool) -> DataFrame:
    flag_columns = columns_matching(df, "flag_", but_not=_DOCUMENT_FLAG_PREFIX)
    return df.withColumn(
        "new_live_ind_sum", row_sum(flag_columns, skip_nulls=skip_nulls)
    )


def compact(applications: DataFrame) -> DataFrame:
    """Clean applications and add 12 ratios and the sum of the contact and property flags."""
    df = _with_ratios(
        applications.drop(*_DROPPED_DOCUMENT_FLAGS), keep_unknown=False, infinite=False
    )
    return _with_flag_sum(df, skip_nulls=False)


def full(applications: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the :func:`compact` features using the full profile's null and infinity handling.

    Also adds the row-wise kurtosis of the document flags and one-hot encoded categories.
    """
    df = _with_ratios(applications, keep_unknown=True, infinite=True)
    df = with_row_kurtosis(
        df, "new_doc_ind_kurt", columns_matching(df, _DOCUMENT_FLAG_PREFIX)
    )
    df = _with_flag_sum(df.drop(*_DROPPED_DOCUMENT_FLAGS), skip_nulls=True)
    return with_indicators(df, catalog.levels("application"))
