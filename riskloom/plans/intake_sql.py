"""DuckDB reference SQL for testing the intake queries under default settings."""

from riskloom.sources.schemas import CONTRACTS, RAW_TABLES, SCHEMAS

_TEXT_DATES = (
    "data_liberacao",
    "data_ultimo_vencimento_original",
    "data_ultimo_vencimento",
    "data_encerramento",
)

_COLUMNS = [
    (table, field.name, field.dataType.simpleString())
    for table in RAW_TABLES
    for field in SCHEMAS[table]
]


def days(start: str, end: str) -> str:
    """Return a SQL expression for the number of 24-hour days between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::INTEGER"


def number(column: str) -> str:
    """Return a SQL expression that replaces NaN with null in a double column."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def _parse_date_expr(column: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    well_formed = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return f"CASE WHEN {well_formed} THEN try_cast({column} AS DATE) END"


def _normalize_missing_expr(column: str, data_type: str) -> str:
    return number(column) if data_type == "double" else column


def _typed_column_sql(column: str, data_type: str) -> str:
    return (
        _parse_date_expr(column)
        if column in _TEXT_DATES
        else _normalize_missing_expr(column, data_type)
    )


RAW_INGEST = " UNION ALL ".join(f"""
    SELECT '{table}' AS base, '{column}' AS coluna, count(*) AS n_rows,
           count(*) FILTER (stored IS NULL) AS n_null,
           count(*) FILTER (stored IS NOT NULL AND moment IS NULL) AS n_invalid,
           count(moment) AS n_valid, min(moment) AS earliest, max(moment) AS latest
    FROM (SELECT {column} AS stored, ({_typed_column_sql(column, data_type)})::TIMESTAMP AS moment FROM {table})
    """ for table, column, data_type in _COLUMNS if column.startswith("data_"))

FILLED_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS base, '{column}' AS coluna,
           '{"string" if column in _TEXT_DATES else data_type}' AS data_type, count(*) AS n_rows,
           count({_normalize_missing_expr(column, data_type)}) AS n_filled,
           count(DISTINCT {_normalize_missing_expr(column, data_type)}) AS n_distinct
    FROM {table}
    """ for table, column, data_type in _COLUMNS)

_CONTRACT_NULLS = " UNION ALL ".join(
    f"SELECT '{column}' AS coluna, count(*) - count({_typed_column_sql(column, data_type)}) AS n, count(*) AS total FROM {table}"
    for table, column, data_type in _COLUMNS
    if table == CONTRACTS
)

RAW_VALIDATION = f"""
WITH checks(check_name, subject, n, total) AS (
    SELECT 'unique_key', 'base_cadastral', count(*) - count(DISTINCT id_cliente), count(*) FROM base_cadastral
    UNION ALL
    SELECT 'unique_key', 'base_submissao', count(*) - count(DISTINCT id_cliente), count(*) FROM base_submissao
    UNION ALL
    SELECT 'coverage', 'base_submissao',
           count(*) FILTER (id_cliente IN (SELECT id_cliente FROM base_cadastral)), count(*)
    FROM base_submissao
    UNION ALL
    SELECT 'coverage', 'historico_emprestimos',
           count(*) FILTER (id_cliente IN (SELECT id_cliente FROM base_cadastral)), count(*)
    FROM historico_emprestimos
    UNION ALL
    SELECT 'coverage', 'historico_parcelas',
           count(*) FILTER (id_contrato IN (SELECT id_contrato FROM historico_emprestimos)), count(*)
    FROM historico_parcelas
    UNION ALL
    SELECT 'cold_start', 'base_submissao',
           count(*) FILTER (id_cliente NOT IN (SELECT id_cliente FROM historico_emprestimos)), count(*)
    FROM base_submissao
    UNION ALL
    SELECT 'high_null', * FROM ({_CONTRACT_NULLS}) WHERE round(100 * n / nullif(total, 0), 2) > 90
)
SELECT *, n / nullif(total, 0) AS share,
       CASE WHEN check_name = 'unique_key' AND n > 0 THEN 'fail'
            WHEN check_name = 'coverage' AND subject = 'base_submissao' AND n < total THEN 'warn'
            ELSE 'ok' END AS status
FROM checks
"""

SCHEMA_CONTRACT_CHECK = f"""
SELECT base, coluna,
       CASE WHEN n_filled IS NULL THEN 'missing' WHEN entries IS NULL THEN 'undocumented' ELSE 'ok' END AS status,
       coalesce(entries, 0) AS n_entries, n_filled
FROM ({FILLED_VALUES})
FULL JOIN (
    SELECT base, coluna, count(*) AS entries FROM dicionario_dados
    WHERE base IS NOT NULL AND coluna IS NOT NULL GROUP BY ALL
) USING (base, coluna)
"""

MISSING_VALUE_REPORT = f"""
SELECT (row_number() OVER (ORDER BY missing_pct DESC, base, coluna))::INTEGER AS place, *
FROM (
    SELECT base, coluna, data_type, n_rows, n_rows - n_filled AS n_missing, 100 * n_missing / n_rows AS missing_pct
    FROM ({FILLED_VALUES}) WHERE n_filled < n_rows
)
QUALIFY place <= 30
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS base, '{join_key}' AS coluna, {join_key} AS missing_id, count(*) AS n_rows
    FROM {table} ANTI JOIN {parent_table} USING ({join_key}) GROUP BY {join_key}
    """
    for table, join_key, parent_table in [
        ("base_submissao", "id_cliente", "base_cadastral"),
        ("historico_emprestimos", "id_cliente", "base_cadastral"),
        ("historico_parcelas", "id_contrato", "historico_emprestimos"),
    ]
)

_INSTALLMENT_RECORDS = f"""
SELECT id_contrato, numero_parcela, id_cliente, {number("versao_parcela")} AS versao_parcela,
       data_prevista_pagamento, data_real_pagamento,
       {number("valor_previsto_parcela")} AS valor_previsto_parcela,
       {number("valor_pago_parcela")} AS valor_pago_parcela,
       {days("data_prevista_pagamento", "data_real_pagamento")} AS dias_atraso
FROM historico_parcelas
"""

INSTALLMENTS_LATEST = f"""
SELECT * FROM ({_INSTALLMENT_RECORDS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_contrato, numero_parcela
    ORDER BY versao_parcela DESC NULLS LAST, data_real_pagamento DESC NULLS LAST,
             data_prevista_pagamento DESC NULLS LAST, id_cliente DESC,
             valor_pago_parcela DESC NULLS LAST, valor_previsto_parcela DESC NULLS LAST
)
"""

INSTALLMENT_VERSION_AUDIT = f"""
SELECT id_contrato, numero_parcela, count(*) AS n_rows, count(DISTINCT record) AS n_distinct_rows,
       count(DISTINCT coalesce(versao_parcela::VARCHAR, 'none')) AS n_versions, max(top) AS top_version,
       count(*) FILTER (versao_parcela IS NOT DISTINCT FROM top) AS n_at_top,
       count(DISTINCT coalesce(dias_atraso > 5, false)) = 2 AS label_conflict
FROM (
    SELECT *, r::VARCHAR AS record, max(versao_parcela) OVER (PARTITION BY id_contrato, numero_parcela) AS top
    FROM ({_INSTALLMENT_RECORDS}) r
)
GROUP BY id_contrato, numero_parcela HAVING count(*) > 1
"""

CONTRACTS_CLEAN = f"""
SELECT {", ".join(
    f"{_typed_column_sql(column, data_type)} AS {column}"
    for table, column, data_type in _COLUMNS
    if table == CONTRACTS and column not in ("taxa_juros_padrao", "taxa_juros_promocional", "data_liberacao")
)}
FROM historico_emprestimos WHERE tipo_contrato IS DISTINCT FROM 'XNA'
"""

COLD_START_APPLICANTS = """
SELECT id_cliente, data_solicitacao, count(id_contrato) AS n_contracts,
       CASE WHEN count(id_contrato) = 0 THEN 'no_contract'
            WHEN data_solicitacao IS NULL THEN 'no_application_date' ELSE 'none_usable' END AS reason
FROM base_submissao LEFT JOIN historico_emprestimos c USING (id_cliente)
GROUP BY id_cliente, data_solicitacao
HAVING count(*) FILTER (c.tipo_contrato IS DISTINCT FROM 'XNA' AND data_decisao < data_solicitacao) = 0
"""

CONTRACT_CATEGORY_COUNTS = """
SELECT coluna, category, count(*) AS n, 100 * count(*) / (SELECT count(*) FROM historico_emprestimos) AS pct,
       (row_number() OVER (PARTITION BY coluna ORDER BY count(*) DESC, category))::INTEGER AS place
FROM historico_emprestimos
UNPIVOT (category FOR coluna IN (
    tipo_contrato, status_contrato, tipo_produto, canal_venda, motivo_recusa, finalidade_emprestimo
))
GROUP BY coluna, category
"""
