"""Built-in column expressions, so every step stays inside whole-stage codegen."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.schemas import ACTIVE_STATUS

# A month folder name: four ASCII digits, a dash, two ASCII digits, nothing
# else.  ``\z`` (not ``$``) so that a trailing line break does not pass.
MONTH_FOLDER_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"

# A month listing's folder path, such as ``/2024-09/``.
MONTH_PATH_PATTERN = r"^/[0-9]{4}-[0-9]{2}/\z"


def active(status: str = "situacao_cadastral") -> Column:
    """True for the active registration status, compared exactly ('2' and ' 02' are not)."""
    return F.col(status) == F.lit(ACTIVE_STATUS)


def cnpj(basico: str = "cnpj_basico", ordem: str = "cnpj_ordem", dv: str = "cnpj_dv") -> Column:
    """Full establishment id: the three parts as stored, no padding; NULL if any part is."""
    return F.concat(F.col(basico), F.col(ordem), F.col(dv))


def cnpj_is(value: str, basico: str = "cnpj_basico", ordem: str = "cnpj_ordem", dv: str = "cnpj_dv") -> Column:
    """Rows whose three id parts concatenate to ``value``.

    Besides the exact test, the first part must be a prefix of ``value`` and
    the last a suffix.  Those are plain ``IN`` lists over single columns, so
    they reach the Parquet scan (row groups skipped by their statistics) and
    carry over to the company side through the join on the root, where the
    concatenation alone does neither.
    """
    prefixes = [value[:i] for i in range(len(value) + 1)]
    suffixes = [value[i:] for i in range(len(value) + 1)]
    return F.col(basico).isin(prefixes) & F.col(dv).isin(suffixes) & (cnpj(basico, ordem, dv) == F.lit(value))


def phone(area: str = "ddd1", number: str = "telefone1") -> Column:
    """Phone as area code then number; NULL when either half is NULL."""
    return F.concat(F.col(area), F.col(number))


def last_path_segment(href: Column | str) -> Column:
    """Text after the last '/', once trailing slashes are removed; no URL decoding."""
    c = F.col(href) if isinstance(href, str) else href
    return F.substring_index(F.regexp_replace(c, r"/+$", ""), "/", -1)


def http_date_to_timestamp(value: Column | str) -> Column:
    """An HTTP date such as 'Sat, 13 Jul 2024 03:12:45 GMT' as a UTC timestamp.

    The weekday is skipped (the pattern parser refuses it).  Under ANSI mode a
    present value that does not parse fails the job; NULL stays NULL.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.to_timestamp(F.substring(F.trim(c), 6, 64), "d MMM yyyy HH:mm:ss z")


def is_month_folder(name: Column | str) -> Column:
    """True for names shaped exactly like ``YYYY-MM`` (the month itself is not checked)."""
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(MONTH_FOLDER_PATTERN)


def cutoff(as_of: datetime | str, days: int) -> Column:
    """``as_of`` minus ``days`` whole days of 24 hours, as a timestamp literal."""
    return F.to_timestamp(F.lit(str(as_of))) - F.make_dt_interval(F.lit(days))


def name_has_prefix(name: Column | str, prefixes: list[str], suffix: str) -> Column:
    """Case-insensitive test: the name starts with one of ``prefixes`` and ends with ``suffix``."""
    c = F.lower(F.col(name) if isinstance(name, str) else name)
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | c.startswith(p.lower())
    return starts & c.endswith(suffix.lower())
