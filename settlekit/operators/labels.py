"""Correcting trade labels that are spelt with other case or white space."""

from __future__ import annotations

import string
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.operators.clean import DEDUPE_TRADES_SQL
from settlekit.schemas import TRADES

KNOWN_LABELS = {
    "region": ["APAC", "EMEA", "NA"],
    "asset_class": ["Equity", "Fixed Income", "FX", "Derivatives", "Commodities"],
    "status": ["Settled", "Failed"],
}


def _plain(label: Column) -> Column:
    """The label in lower case (A-Z), with single blanks inside and none around it."""
    return F.translate(F.trim(F.regexp_replace(label, r"(?U)\s+", " ")), string.ascii_uppercase, string.ascii_lowercase)


def _correct(column: str, known: list[str]) -> Column:
    """The known value that the label stands for: itself, or the only one alike; else NULL."""
    plain = {v: " ".join(v.split()).translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for v in known}
    times = Counter(plain.values())
    fits = F.lit(None).cast("string")
    for value, key in plain.items():
        if times[key] == 1:
            fits = F.when(_plain(F.col(column)) == key, value).otherwise(fits)
    return F.when(F.col(column).isin(known), F.col(column)).otherwise(fits)


def known_labels(rates: DataFrame) -> dict[str, list[str]]:
    """The known values of each label column; currencies are those with a rate, a short fixed list."""
    return {**KNOWN_LABELS, "currency": sorted({r[0] for r in rates.select("currency").where("currency is not null").collect()})}


def label_corrections(trades: DataFrame, known: dict[str, list[str]]) -> DataFrame:
    """One row per trade and label that isn't exactly a known value: transaction_id,
    column_name, stored_value and corrected_value (NULL if no or several known values fit)."""
    unknown = [F.when(~F.col(c).isin(values), F.struct(
        F.lit(c).alias("column_name"), F.col(c).alias("stored_value"), _correct(c, values).alias("corrected_value")))
        for c, values in known.items()]
    return trades.select("transaction_id", F.explode(F.array_compact(F.array(*unknown))).alias("f")).select("transaction_id", "f.*")


def corrected_trades(trades: DataFrame, known: dict[str, list[str]]) -> DataFrame:
    """``trades`` with corrected labels in place; those without a correction stay as they are."""
    return trades.select(*(F.coalesce(_correct(c, known[c]), c).alias(c) if c in known else F.col(c) for c in TRADES.fieldNames()))


# Reference SQL (DuckDB) for the corrections.
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
CORRECT_TRADE_LABELS_SQL = f"""
WITH d AS ({DEDUPE_TRADES_SQL}),
known AS (SELECT 'currency' AS column_name, currency AS value FROM fx_rates
          UNION ALL {' UNION ALL '.join(f"SELECT '{c}', '{v}'" for c, values in KNOWN_LABELS.items() for v in values)}),
stored AS ({' UNION ALL '.join(f"SELECT transaction_id, '{c}' AS column_name, {c} AS stored_value FROM d" for c in [*KNOWN_LABELS, 'currency'])})
SELECT s.*, CASE WHEN count(k.value) = 1 THEN min(k.value) END AS corrected_value
FROM stored s LEFT JOIN known k ON k.column_name = s.column_name
  AND lower(k.value) = lower(trim(regexp_replace(s.stored_value, '{_SPACE}', ' ', 'g')))
WHERE (s.column_name, s.stored_value) NOT IN (SELECT (column_name, value) FROM known)
GROUP BY ALL
"""
