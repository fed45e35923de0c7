"""The id an establishment should have, whatever was delivered.

An id is the company root (8 characters), the branch number (4) and two check
digits.  Some deliveries drop leading zeros or carry missing or wrong check
digits, which cuts an establishment's history apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.columns import cnpj
from cadastra.schemas import ESTABLISHMENT_KEY

# Weights of the 13 characters before the second check digit; the first one has no leading 6.
WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _padded(part: str, length: int) -> Column:
    return F.when(F.col(part).rlike(rf"^[0-9A-Z]{{1,{length}}}\z"), F.lpad(part, length, "0"))


def check_digit(text: Column, weights: tuple[int, ...]) -> Column:
    """Modulo-11 check digit; digits count as themselves, letters from 17 ('A') to 42 ('Z')."""
    total = F.lit(0)
    for at, weight in enumerate(weights, 1):
        total += (F.ascii(F.substring(text, at, 1)) - 48) * weight
    rest = total % 11
    return F.when(rest < 2, 0).otherwise(11 - rest).cast("string")


def repaired_ids(establishments: DataFrame) -> DataFrame:
    """Every delivered id with its rows, the correct id, and whether it was delivered so.

    The correct id is NULL when root or branch number is NULL, empty, too long
    or holds anything but digits and capital letters.  The delivered check
    digits do not affect it.
    """
    basico, ordem, _ = ESTABLISHMENT_KEY
    ids = establishments.groupBy(*ESTABLISHMENT_KEY).agg(F.count("*").alias("linhas"))
    known = ids.withColumn("_raiz", F.concat(_padded(basico, 8), _padded(ordem, 4)))
    known = known.withColumn("_raiz", F.concat("_raiz", check_digit(F.col("_raiz"), WEIGHTS[1:])))
    correct = F.concat("_raiz", check_digit(F.col("_raiz"), WEIGHTS))
    return known.withColumn("cnpj_correto", correct).select(
        *ESTABLISHMENT_KEY, "linhas", "cnpj_correto", F.coalesce(cnpj() == F.col("cnpj_correto"), F.lit(False)).alias("correto"))
