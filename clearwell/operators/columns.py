"""Convert raw text fields to named, typed columns without dropping any rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clearwell.functions.clock import season_of
from clearwell.functions.literals import is_in, quoted
from clearwell.functions.parsing import parse_number, parse_wall_clock
from clearwell.rules import DEFAULT_RULES, MISSING_TOKENS, Rules
from clearwell.schema import DATASET_COLUMNS, EXTRA_COLUMN, METADATA_FIELDS, SHORT_NAMES


def null_if_missing(col_name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return column ``col_name`` with missing-value tokens replaced by null."""
    return F.when(~is_in(col_name, rules.missing_tokens), F.col(quoted(col_name)))


def nullify_missing_tokens(
    df: DataFrame, col_names: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    return df.withColumns({name: null_if_missing(name, rules) for name in col_names})


def drop_metadata(raw: DataFrame) -> DataFrame:
    """Drop the identifier and remark columns that are not part of the clean dataset."""
    return raw.drop(*METADATA_FIELDS)


def with_short_names(
    raw: DataFrame, fields: Iterable[str] = tuple(SHORT_NAMES)
) -> DataFrame:
    """Copy ``fields`` (by default site, sample type, test and unit) to their short column names."""
    return raw.withColumns({SHORT_NAMES[name]: F.col(name) for name in fields})


def with_labels(
    raw: DataFrame,
    fields: Iterable[str] = tuple(SHORT_NAMES),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the same columns as :func:`with_short_names`, with nulls for missing-value tokens."""
    return raw.withColumns(
        {SHORT_NAMES[name]: null_if_missing(name, rules) for name in fields}
    )


def parse_numbers(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse numeric ``result``, ``easting`` and ``northing`` columns from their text fields."""
    col_names = ("result", "easting", "northing")
    return df.withColumns(
        {
            n: parse_number(_null_if_custom_missing(f"{n}_text", rules))
            for n in col_names
        }
    )


def parse_times(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``sample_time`` into ``sampled_at`` and add the :func:`with_calendar` columns."""
    sampled_at = parse_wall_clock(_null_if_custom_missing("sample_time", rules))
    return with_calendar(df.withColumn("sampled_at", sampled_at))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``season`` and ``source_year``. The year falls back to ``file_year`` for undated rows."""
    year = F.coalesce(F.year("sampled_at"), "file_year").cast("long")
    return df.withColumns(
        {"season": season_of(F.col("sampled_at")), "source_year": year}
    )


def select_dataset_columns(df: DataFrame) -> DataFrame:
    """Select the dataset columns in order, with extra input columns before the coordinates."""
    column_order = list(DATASET_COLUMNS)
    column_order.insert(column_order.index("latitude"), EXTRA_COLUMN)
    available_cols = set(df.columns)
    return df.select(*(name for name in column_order if name in available_cols))


def _null_if_custom_missing(col_name: str, rules: Rules) -> Column:
    """Nullify custom missing-value tokens such as ``-999``. The defaults already parse to null."""
    custom_tokens = [
        token for token in rules.missing_tokens if token not in MISSING_TOKENS
    ]
    return (
        F.when(~is_in(col_name, custom_tokens), F.col(col_name))
        if custom_tokens
        else F.col(col_name)
    )
