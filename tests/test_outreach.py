"""Activities, contact groups and validity periods of small, made-up leads."""

from cadastra.operators.leads import lead_months
from cadastra.operators.outreach import activity_directory, contact_groups
from cadastra.operators.reports import validity_periods
from cadastra.schemas import HISTORY_COLUMNS


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_activities(spark):
    rows = spark.createDataFrame(
        [
            ("10000000", "0001", "00", "1", "2,3,,2"),
            ("10000000", "0001", "00", "2", None),
            ("20000000", "0001", "00", "", "3"),
            ("30000000", "0001", "00", None, None),
        ],
        "cnpj_basico string, cnpj_ordem string, cnpj_dv string, cnae_fiscal_principal string, cnae_fiscal_secundaria string",
    )
    lookup = spark.createDataFrame([("1", "um"), ("2", "dois")], "codigo string, descricao string")
    assert _tuples(activity_directory(rows, lookup)) == [
        ("10000000000100", "1", False, "um"),
        ("10000000000100", "2", True, "dois"),
        ("10000000000100", "3", False, None),
        ("20000000000100", "3", False, None),
    ]


def test_contact_groups(spark):
    leads = spark.createDataFrame(
        [
            ("10000000000100", "a@x", None),
            ("10000000000200", None, "11"),
            ("20000000000100", "b@x", "11"),
            ("30000000000100", "b@x", None),
            ("40000000000100", None, None),
        ],
        "cnpj string, email string, telefone string",
    )
    first = "10000000000100"
    assert _tuples(contact_groups(leads)) == [
        (first, first, 4, 3),
        ("10000000000200", first, 4, 3),
        ("20000000000100", first, 4, 3),
        ("30000000000100", first, 4, 3),
        ("40000000000100", "40000000000100", 1, 1),
    ]


def test_validity_periods(spark):
    def lead(cnpj, month, uf, email=None):
        return tuple({"cnpj": cnpj, "data_referencia": month, "uf": uf, "email": email}.get(c) for c in HISTORY_COLUMNS)

    months = ["2024-01", "2024-02", "2024-04", "2024-05"]
    history = spark.createDataFrame(
        [lead("A", m, "SP") for m in months]
        + [lead("B", "2024-01", "SP"), lead("B", "2024-02", "RJ"), lead("B", "2024-04", "SP", "")]
        + [lead("C", "2024-01", "SP"), lead("C", "2024-04", "SP"), lead("C", "2024-05", "SP")],
        ", ".join(f"{c} string" for c in HISTORY_COLUMNS),
    )
    expected = [
        ("A", "SP", None, "2024-01", None, 4),
        ("B", "RJ", None, "2024-02", "2024-02", 1),
        ("B", "SP", "", "2024-04", "2024-04", 1),
        ("B", "SP", None, "2024-01", "2024-01", 1),
        ("C", "SP", None, "2024-01", "2024-01", 1),
        ("C", "SP", None, "2024-04", None, 2),
    ]
    for known in (months, None):
        periods = validity_periods(history, known).select("cnpj", "uf", "email", "valido_de", "valido_ate", "meses")
        assert sorted(_tuples(periods), key=str) == sorted(expected, key=str)


def test_months_with_missing_or_ambiguous_ids(spark):
    rows = spark.createDataFrame(
        [
            ("1", "12345678", "0001", "99"),
            ("1", "12345678", "0001", "99"),
            ("2", "12345678", "0001", "99"),
            ("2", "1234567", "80001", "99"),
            ("3", "1234567", "80001", "99"),
            ("4", None, "0001", "99"),
        ],
        "data_referencia string, cnpj_basico string, cnpj_ordem string, cnpj_dv string",
    )
    assert lead_months(rows) == {"1": True, "2": False, "3": True, "4": False}
