"""Conversion to USD at the exchange rate effective on an agreement's start date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.ingest.sheets import read_sheet_entries
from tallyhouse.operators.intervals import asof_join, with_valid_until
from tallyhouse.sources.sheets import FX_RATES
from tallyhouse.warehouse import Warehouse, model

RATE_COLUMNS = {"EUR": "eur_to_usd", "CHF": "chf_to_usd"}
KNOWN_CURRENCIES = ("USD", *RATE_COLUMNS)


@model
def fx_rates(wh: Warehouse) -> DataFrame:
    """Return the irregularly dated exchange rates, with at most one row per day."""
    return read_sheet_entries(wh, FX_RATES)


@model
def fx_rate_intervals(wh: Warehouse) -> DataFrame:
    """Return each rate with the date it is superseded. An unparseable rate is null for its entire interval."""
    return with_valid_until(fx_rates(wh), [], "rate_date").select(
        "rate_date", "valid_until", *RATE_COLUMNS.values()
    )


def with_amount_usd(agreements: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_usd``, which is null if the currency is unknown or no rate is effective on ``start_date``."""
    rates_by_currency = rates.unpivot(
        "rate_date",
        [col(column).alias(code) for code, column in RATE_COLUMNS.items()],
        "currency",
        "usd_rate",
    )
    with_rates = asof_join(
        agreements, rates_by_currency, "currency", "start_date", "rate_date"
    )
    return with_rates.withColumn(
        "amount_usd", expr("amount * if(currency = 'USD', 1, usd_rate)")
    ).drop("usd_rate")
