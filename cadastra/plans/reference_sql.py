"""Reference SQL (DuckDB dialect) stating what the named jobs return.

Each statement reads the registry tables as views under their own names
(``estabelecimentos``, ``empresas``, ``cnaes``, ``municipios``, ``listagens``,
``arquivos``) and restates a job's result in plain SQL, so the Spark plans
can be checked against an independent engine.  Jobs over ZIP archives have
no statement here: they are checked against Python's own ZIP reader.  The
lead build, the history and its searches are checked against expected rows
written by hand and a plain-Python version.
"""

from __future__ import annotations

# Rows of each month's earliest publication, and the lookups as first loaded
# (``desde`` is the month that added the code).
FIRST_PUBLICATIONS = """
est1 AS (
  SELECT e.* FROM estabelecimentos e
  JOIN (SELECT data_referencia, min(publicado_em) AS p FROM estabelecimentos GROUP BY 1) f
    ON f.data_referencia = e.data_referencia AND f.p = e.publicado_em),
emp1 AS (
  SELECT e.* FROM empresas e
  JOIN (SELECT data_referencia, min(publicado_em) AS p FROM empresas GROUP BY 1) f
    ON f.data_referencia = e.data_referencia AND f.p = e.publicado_em),
cn AS (
  SELECT codigo, arg_min(descricao, data_referencia) AS descricao, min(data_referencia) AS desde
  FROM cnaes WHERE codigo IS NOT NULL GROUP BY codigo),
mu AS (
  SELECT codigo, arg_min(nome, data_referencia) AS nome, min(data_referencia) AS desde
  FROM municipios WHERE codigo IS NOT NULL GROUP BY codigo)"""


LEAD_COLUMNS_SQL = (
    "cnpj, razao_social, nome_fantasia, municipio_nome, uf, cnae, cnae_descricao, "
    "porte_empresa, natureza_juridica, email, telefone"
)
STAGED_COLUMNS_SQL = (
    "cnpj_basico, cnpj_ordem, cnpj_dv, nome_fantasia, situacao_cadastral, cnae_fiscal_principal, "
    "cnae_fiscal_secundaria, municipio, uf, correio_eletronico, ddd1, telefone1"
)


ACTIVE_ESTABLISHMENTS = (
    f"SELECT {STAGED_COLUMNS_SQL}, data_referencia, arquivo FROM estabelecimentos WHERE situacao_cadastral = '02'"
)

STAGING_REFRESH = f"WITH{FIRST_PUBLICATIONS} SELECT {STAGED_COLUMNS_SQL} FROM est1 WHERE data_referencia = '2024-09'"

SCAN_COMPANIES_LEGACY_SWAP = f"""WITH{FIRST_PUBLICATIONS}
SELECT cnpj_basico, razao_social, natureza_juridica AS porte_empresa, porte_empresa AS natureza_juridica
FROM emp1 WHERE data_referencia = '2024-07'"""

ENRICH_COMPANY = f"""WITH{FIRST_PUBLICATIONS}
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv, c.razao_social, c.porte_empresa, c.natureza_juridica
FROM est1 e LEFT JOIN emp1 c ON c.cnpj_basico = e.cnpj_basico AND c.data_referencia = e.data_referencia
WHERE e.data_referencia = '2024-11' AND e.situacao_cadastral = '02'"""

ENRICH_CNAE = f"""WITH{FIRST_PUBLICATIONS}
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv, e.cnae_fiscal_principal, d.descricao AS cnae_descricao
FROM est1 e LEFT JOIN cn d ON d.codigo = e.cnae_fiscal_principal AND d.desde <= '2024-11'
WHERE e.data_referencia = '2024-11' AND e.situacao_cadastral = '02'"""

ENRICH_MUNICIPIO = f"""WITH{FIRST_PUBLICATIONS}
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv, e.municipio, e.uf, m.nome AS municipio_nome
FROM est1 e LEFT JOIN mu m ON m.codigo = e.municipio AND m.desde <= '2024-11'
WHERE e.data_referencia = '2024-11' AND e.situacao_cadastral = '02'"""

DIM_CNAE_INCREMENTAL = f"WITH{FIRST_PUBLICATIONS} SELECT codigo, descricao FROM cn"
DIM_MUNICIPIO_INCREMENTAL = f"WITH{FIRST_PUBLICATIONS} SELECT codigo, nome FROM mu"

NEW_DIMENSION_CODES = f"""WITH{FIRST_PUBLICATIONS}
SELECT 'dim_cnae' AS tabela, desde AS data_referencia, codigo, descricao FROM cn
UNION ALL
SELECT 'dim_municipio' AS tabela, desde AS data_referencia, codigo, nome AS descricao FROM mu"""

CNAE_DESCRIPTION_DRIFT = f"""WITH{FIRST_PUBLICATIONS}
SELECT c.codigo, c.data_referencia, f.descricao AS descricao_armazenada, c.descricao AS descricao_entregue
FROM cnaes c JOIN cn f ON f.codigo = c.codigo AND f.desde <= c.data_referencia
WHERE c.descricao IS DISTINCT FROM f.descricao"""

MUNICIPIO_NAME_COLLISIONS = """
SELECT data_referencia, nome, list_sort(list_distinct(list(codigo))) AS codigos
FROM municipios WHERE nome IS NOT NULL AND codigo IS NOT NULL
GROUP BY data_referencia, nome HAVING count(DISTINCT codigo) >= 2"""

KEY_VIOLATIONS = f"""WITH{FIRST_PUBLICATIONS},
lead_keys AS (
  SELECT data_referencia, cnpj_basico || cnpj_ordem || cnpj_dv AS chave, count(*) AS linhas,
         count(DISTINCT (cnpj_basico, cnpj_ordem, cnpj_dv)) AS triplas
  FROM est1 WHERE situacao_cadastral = '02' GROUP BY 1, 2),
cn_counts AS (SELECT data_referencia, codigo, count(*) AS linhas FROM cnaes GROUP BY 1, 2),
mu_counts AS (SELECT data_referencia, codigo, count(*) AS linhas FROM municipios GROUP BY 1, 2)
SELECT 'leads_current' AS tabela, data_referencia, chave, linhas FROM lead_keys WHERE chave IS NULL OR triplas > 1
UNION ALL
SELECT 'dim_cnae', k.data_referencia, k.codigo, k.linhas FROM cn_counts k
WHERE (k.codigo IS NOT NULL AND k.linhas > 1 AND k.data_referencia = (SELECT desde FROM cn WHERE cn.codigo = k.codigo))
   OR (k.codigo IS NULL AND k.data_referencia <= (SELECT min(desde) FROM cn))
UNION ALL
SELECT 'dim_municipio', k.data_referencia, k.codigo, k.linhas FROM mu_counts k
WHERE (k.codigo IS NOT NULL AND k.linhas > 1 AND k.data_referencia = (SELECT desde FROM mu WHERE mu.codigo = k.codigo))
   OR (k.codigo IS NULL AND k.data_referencia <= (SELECT min(desde) FROM mu))"""

UNMATCHED_CODES = f"""WITH{FIRST_PUBLICATIONS}
SELECT 'cnae' AS tabela, e.data_referencia, e.cnae_fiscal_principal AS codigo, count(*) AS linhas
FROM est1 e WHERE e.situacao_cadastral = '02' AND NOT EXISTS (
  SELECT 1 FROM cn WHERE cn.codigo = e.cnae_fiscal_principal AND cn.desde <= e.data_referencia)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'municipio' AS tabela, e.data_referencia, e.municipio AS codigo, count(*) AS linhas
FROM est1 e WHERE e.situacao_cadastral = '02' AND NOT EXISTS (
  SELECT 1 FROM mu WHERE mu.codigo = e.municipio AND mu.desde <= e.data_referencia)
GROUP BY 1, 2, 3"""

ORPHAN_ESTABLISHMENTS = f"""WITH{FIRST_PUBLICATIONS},
ids AS (
  SELECT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS n
  FROM est1 WHERE situacao_cadastral = '02' GROUP BY ALL)
SELECT data_referencia, cnpj_basico, count(*) AS estabelecimentos, CAST(sum(n) AS BIGINT) AS linhas
FROM ids i WHERE NOT EXISTS (
  SELECT 1 FROM emp1 c WHERE c.data_referencia = i.data_referencia AND c.cnpj_basico = i.cnpj_basico)
GROUP BY 1, 2"""

_ALL_FIELDS = (
    "cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial, nome_fantasia, situacao_cadastral, "
    "data_situacao_cadastral, motivo_situacao_cadastral, nome_cidade_exterior, pais, data_inicio_atividade, "
    "cnae_fiscal_principal, cnae_fiscal_secundaria, tipo_logradouro, logradouro, numero, complemento, bairro, "
    "cep, uf, municipio, ddd1, telefone1, ddd2, telefone2, ddd_fax, fax, correio_eletronico, situacao_especial, "
    "data_situacao_especial"
)

DUPLICATE_ESTABLISHMENT_KEYS = f"""WITH{FIRST_PUBLICATIONS},
versions AS (SELECT data_referencia, {_ALL_FIELDS}, count(*) AS n FROM est1 GROUP BY ALL)
SELECT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS versoes
FROM versions GROUP BY 1, 2, 3, 4 HAVING sum(n) >= 2"""

STATUS_TRANSITIONS = f"""WITH{FIRST_PUBLICATIONS},
s AS (SELECT data_referencia AS m, cnpj_basico AS b, cnpj_ordem AS o, cnpj_dv AS d,
             max(situacao_cadastral) AS st FROM est1 GROUP BY ALL),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT data_referencia AS m FROM est1)),
keys AS (SELECT DISTINCT mo.m, mo.p, k.b, k.o, k.d FROM months mo JOIN s k ON k.m = mo.m OR k.m = mo.p
         WHERE mo.p IS NOT NULL)
SELECT keys.m AS data_referencia, a.st AS de, c.st AS para, count(*) AS estabelecimentos
FROM keys
LEFT JOIN s a ON a.m = keys.p AND a.b IS NOT DISTINCT FROM keys.b AND a.o IS NOT DISTINCT FROM keys.o
             AND a.d IS NOT DISTINCT FROM keys.d
LEFT JOIN s c ON c.m = keys.m AND c.b IS NOT DISTINCT FROM keys.b AND c.o IS NOT DISTINCT FROM keys.o
             AND c.d IS NOT DISTINCT FROM keys.d
WHERE a.st IS DISTINCT FROM c.st
GROUP BY 1, 2, 3"""

COMPANY_BRANCH_COUNTS = f"""WITH{FIRST_PUBLICATIONS},
a AS (SELECT * FROM est1 WHERE situacao_cadastral = '02'),
br AS (SELECT data_referencia, cnpj_basico, count(*) AS f
       FROM (SELECT DISTINCT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv FROM a) GROUP BY 1, 2),
ufs AS (SELECT data_referencia, cnpj_basico, count(DISTINCT uf) AS u FROM a GROUP BY 1, 2)
SELECT br.data_referencia, br.cnpj_basico, br.f AS filiais_ativas, ufs.u AS ufs
FROM br JOIN ufs ON br.data_referencia = ufs.data_referencia AND br.cnpj_basico IS NOT DISTINCT FROM ufs.cnpj_basico"""




# Listing replies, split into response elements with regular expressions
# (any namespace prefix), dates read as HTTP dates.
LISTING_ENTRIES_CTE = r"""
responses AS (
  SELECT listing_id, pasta, r.pos - 1 AS pos, r.body
  FROM (SELECT listing_id, pasta,
               unnest(list_transform(regexp_extract_all(xml, '<(?:\w+:)?response>(.*?)</(?:\w+:)?response>', 1),
                                     lambda x, i: {'body': x, 'pos': i})) AS r
        FROM listagens)),
entries AS (
  SELECT listing_id, pasta, CAST(pos AS INTEGER) AS pos,
         nullif(regexp_extract(body, '<(?:\w+:)?href>(.*?)</(?:\w+:)?href>', 1), '') AS href,
         regexp_matches(body, '<(?:\w+:)?href>') AS has_href,
         nullif(regexp_extract(body, '<(?:\w+:)?getlastmodified>(.*?)</(?:\w+:)?getlastmodified>', 1), '') AS lm,
         TRY_CAST(trim(nullif(regexp_extract(body, '<(?:\w+:)?getcontentlength>(.*?)</(?:\w+:)?getcontentlength>', 1), ''))
                  AS BIGINT) AS tamanho
  FROM responses),
listed AS (
  SELECT listing_id, pasta, pos, CASE WHEN has_href THEN coalesce(href, '') END AS href,
         CASE WHEN has_href THEN regexp_extract(regexp_replace(coalesce(href, ''), '/+$', ''), '([^/]*)$', 1) END AS nome,
         CAST(strptime(substr(trim(lm), 6), '%d %b %Y %H:%M:%S GMT') AS TIMESTAMP) AS last_modified, tamanho
  FROM entries)"""

LISTING_ENTRIES = f"WITH{LISTING_ENTRIES_CTE} SELECT listing_id, pos, href, nome, last_modified, tamanho FROM listed"

MONTH_FOLDERS_CTE = LISTING_ENTRIES_CTE + r""",
month_folders AS (
  SELECT nome AS mes, arg_max(last_modified, pos) AS last_modified FROM listed
  WHERE pasta = '/' AND href IS NOT NULL AND last_modified IS NOT NULL
    AND regexp_full_match(nome, '[0-9]{4}-[0-9]{2}')
  GROUP BY nome)"""

MONTH_FOLDERS = f"WITH{MONTH_FOLDERS_CTE} SELECT mes, last_modified FROM month_folders"

UPDATED_MONTHS = f"""WITH{MONTH_FOLDERS_CTE}
SELECT mes, last_modified, CAST(row_number() OVER (ORDER BY mes) AS INTEGER) AS ordem FROM month_folders
WHERE last_modified >= TIMESTAMP '2025-01-20 12:00:00' - INTERVAL 15 DAY"""

RELEVANT_CTE = MONTH_FOLDERS_CTE + r""",
relevant AS (
  SELECT replace(pasta, '/', '') AS mes, nome, tamanho FROM listed
  WHERE regexp_full_match(pasta, '/[0-9]{4}-[0-9]{2}/')
    AND (lower(nome) LIKE 'estabelecimentos%' OR lower(nome) LIKE 'empresas%'
         OR lower(nome) LIKE 'cnae%' OR lower(nome) LIKE 'municipios%')
    AND lower(nome) LIKE '%.zip'),
landed AS (SELECT data_referencia AS mes, nome, max(tamanho) AS tamanho FROM arquivos WHERE tamanho > 0 GROUP BY 1, 2),
missing AS (SELECT r.mes, r.nome FROM relevant r
            WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.mes = r.mes AND l.nome = r.nome))"""

RELEVANT_ARCHIVES = f"WITH{RELEVANT_CTE} SELECT mes, nome, tamanho FROM relevant"
MISSING_ARCHIVES = f"WITH{RELEVANT_CTE} SELECT mes, nome FROM missing"
LANDED_ARCHIVES = f"WITH{RELEVANT_CTE} SELECT r.mes, r.nome, l.tamanho FROM relevant r JOIN landed l ON l.mes = r.mes AND l.nome = r.nome"

DELIVERY_SUMMARY = f"""WITH{RELEVANT_CTE}
SELECT e.mes, e.esperados,
  (SELECT count(*) FROM relevant r JOIN landed l ON l.mes = r.mes AND l.nome = r.nome WHERE r.mes = e.mes) AS presentes,
  (SELECT count(*) FROM missing m WHERE m.mes = e.mes) AS faltantes,
  (SELECT count(*) FROM arquivos a WHERE a.data_referencia = e.mes
     AND NOT EXISTS (SELECT 1 FROM relevant r WHERE r.mes = a.data_referencia AND r.nome = a.nome)) AS outros,
  (SELECT count(*) FROM missing m WHERE m.mes = e.mes) = 0 AS completo
FROM (SELECT mes, count(*) AS esperados FROM relevant GROUP BY mes) e"""

REFRESH_PLAN = f"""WITH{RELEVANT_CTE},
updated AS (SELECT mes, CAST(row_number() OVER (ORDER BY mes) AS INTEGER) AS ordem FROM month_folders
            WHERE last_modified >= TIMESTAMP '2025-01-20 12:00:00' - INTERVAL 15 DAY),
p AS (SELECT u.mes, u.ordem,
             EXISTS (SELECT 1 FROM listagens l WHERE l.pasta = '/' || u.mes || '/') AS listado,
             (SELECT count(*) FROM missing m WHERE m.mes = u.mes) AS n
      FROM updated u)
SELECT mes, ordem, listado, CASE WHEN listado THEN n END AS faltantes, listado AND n = 0 AS carregar FROM p"""


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "active_establishments": ACTIVE_ESTABLISHMENTS,
        "enrich_company": ENRICH_COMPANY,
        "enrich_cnae": ENRICH_CNAE,
        "enrich_municipio": ENRICH_MUNICIPIO,
        "dim_cnae_incremental": DIM_CNAE_INCREMENTAL,
        "dim_municipio_incremental": DIM_MUNICIPIO_INCREMENTAL,
        "new_dimension_codes": NEW_DIMENSION_CODES,
        "cnae_description_drift": CNAE_DESCRIPTION_DRIFT,
        "municipio_name_collisions": MUNICIPIO_NAME_COLLISIONS,
        "key_violations": KEY_VIOLATIONS,
        "unmatched_codes": UNMATCHED_CODES,
        "orphan_establishments": ORPHAN_ESTABLISHMENTS,
        "duplicate_establishment_keys": DUPLICATE_ESTABLISHMENT_KEYS,
        "status_transitions": STATUS_TRANSITIONS,
        "company_branch_counts": COMPANY_BRANCH_COUNTS,
        "listing_entries": LISTING_ENTRIES,
        "month_folders": MONTH_FOLDERS,
        "updated_months": UPDATED_MONTHS,
        "relevant_archives": RELEVANT_ARCHIVES,
        "missing_archives": MISSING_ARCHIVES,
        "landed_archives": LANDED_ARCHIVES,
        "delivery_summary": DELIVERY_SUMMARY,
        "refresh_plan": REFRESH_PLAN,
        "staging_refresh": STAGING_REFRESH,
        "scan_companies_legacy_swap": SCAN_COMPANIES_LEGACY_SWAP,
    }
