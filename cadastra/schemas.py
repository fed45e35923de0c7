"""Fixed layouts of the delivery files and of the warehouse tables.

Every registry field is text: codes keep their leading zeros, dates stay
``YYYYMMDD`` strings and money keeps its decimal comma.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of an establishment delivery file (``*.ESTABELE``), 30 fields.
ESTABLISHMENT_FIELDS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "pais",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd1",
    "telefone1",
    "ddd2",
    "telefone2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
]

# Field order of a company delivery file (``*.EMPRECSV``), 7 fields.
COMPANY_FIELDS = [
    "cnpj_basico",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "porte_empresa",
    "ente_federativo_responsavel",
]

# Lookup files: activity codes (``*.CNAECSV``) and municipalities (``*.MUNICCSV``).
CNAE_FIELDS = ["codigo", "descricao"]
MUNICIPIO_FIELDS = ["codigo", "nome"]

# Staged establishment columns (``estabelecimentos_raw``), in table order.
STAGED_ESTABLISHMENT_COLUMNS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "nome_fantasia",
    "situacao_cadastral",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "municipio",
    "uf",
    "correio_eletronico",
    "ddd1",
    "telefone1",
]

# Staged company columns (``empresas_raw``), in table order.
STAGED_COMPANY_COLUMNS = ["cnpj_basico", "razao_social", "porte_empresa", "natureza_juridica"]

# The three parts of an establishment id, concatenated into ``cnpj``.
ESTABLISHMENT_KEY = ["cnpj_basico", "cnpj_ordem", "cnpj_dv"]

# Lead columns (``leads_current``), in table order.
LEAD_COLUMNS = [
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "municipio_nome",
    "uf",
    "cnae",
    "cnae_descricao",
    "porte_empresa",
    "natureza_juridica",
    "email",
    "telefone",
]

# Snapshot history columns (``leads``): the lead plus its month.
HISTORY_COLUMNS = LEAD_COLUMNS + ["data_referencia"]

# Registration status that makes an establishment an active lead.
ACTIVE_STATUS = "02"

# Default and maximum page size of the paged searches.
DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 1000


def strings(columns: list[str]) -> T.StructType:
    """A schema of nullable string fields named ``columns``."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


STAGED_ESTABLISHMENT_SCHEMA = strings(STAGED_ESTABLISHMENT_COLUMNS)
STAGED_COMPANY_SCHEMA = strings(STAGED_COMPANY_COLUMNS)
DIM_CNAE_SCHEMA = strings(CNAE_FIELDS)
DIM_MUNICIPIO_SCHEMA = strings(MUNICIPIO_FIELDS)
LEAD_SCHEMA = strings(LEAD_COLUMNS)
HISTORY_SCHEMA = strings(HISTORY_COLUMNS)

# Outcome record of an archive expansion, one row per member (or per unreadable archive).
EXPANSION_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType(), True),
        T.StructField("data_referencia", T.StringType(), True),
        T.StructField("membro", T.StringType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)
