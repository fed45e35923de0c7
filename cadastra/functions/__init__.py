"""Column expressions shared by the jobs."""

from cadastra.functions.columns import (
    active,
    cnpj,
    cutoff,
    http_date_to_timestamp,
    is_month_folder,
    last_path_segment,
    name_has_prefix,
    phone,
)

__all__ = [
    "active",
    "cnpj",
    "cutoff",
    "http_date_to_timestamp",
    "is_month_folder",
    "last_path_segment",
    "name_has_prefix",
    "phone",
]
