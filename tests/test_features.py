"""Test point-in-time correctness of the features: no future data leakage, and sensible cold-start defaults."""

from datetime import timedelta

import pytest

from riskloom import DEFAULTS
from riskloom.features.catalog import FULL, REDUCED
from riskloom.features.history_store import HistoryStore
from riskloom.plans import features
from riskloom.plans.features_sql import SCORING_FEATURES, TRAINING_FEATURES
from riskloom.plans.intake_sql import INSTALLMENTS_LATEST
from riskloom.portfolio import (
    SCORING_LEADING_COLUMNS,
    TRAINING_LEADING_COLUMNS,
    Portfolio,
)
from riskloom.sources.outputs import Outputs
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    index_by_key,
    read_csv,
    read_extract,
    run_sql,
    run_queries_concurrently,
    write_extract,
    write_table,
)
from tests.unruly import SKEWED_CUSTOMER_ID

APPLICATION_TIME = parse_timestamp("2024-03-01 10:00")
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

RECENT, TIED, UNPAID, STRANGER, UNDATED = range(5)


@pytest.fixture(scope="module")
def applicants(spark, tmp_path_factory):
    ages = [
        -DAY,
        0 * DAY,
        MICROSECOND,
        91 * DAY - MICROSECOND,
        91 * DAY,
        180 * DAY,
        366 * DAY - MICROSECOND,
        366 * DAY,
    ]
    contracts = [
        {"id_cliente": RECENT, "data_decisao": APPLICATION_TIME - age} for age in ages
    ]
    contracts += [
        {
            "id_cliente": TIED,
            "data_decisao": APPLICATION_TIME - DAY,
            "tipo_produto": product,
        }
        for product in "baba"
    ]
    contracts += [
        {"id_cliente": customer, "data_decisao": APPLICATION_TIME - 60 * DAY}
        for customer in (UNDATED, UNPAID)
    ]
    unpaid_installment = {
        "id_contrato": len(contracts) - 1,
        "id_cliente": UNPAID,
        "numero_parcela": 1,
    }
    zero_divisor_amounts = {
        "valor_credito": 100.0,
        "valor_bem": 0.0,
        "valor_parcela": 0.0,
    }
    data_dir = write_extract(
        tmp_path_factory.mktemp("features"),
        base_cadastral=[
            {
                "id_cliente": RECENT,
                "renda_anual": 0.0,
                "qtd_filhos": 1,
                "qtd_membros_familia": 0,
            }
        ],
        base_submissao=[
            {
                "id_cliente": customer,
                "data_solicitacao": APPLICATION_TIME,
                **zero_divisor_amounts,
            }
            for customer in range(UNDATED)
        ]
        + [{"id_cliente": UNDATED}],
        historico_emprestimos=[
            {"id_contrato": contract_id, **contract}
            for contract_id, contract in enumerate(contracts)
        ],
        historico_parcelas=[
            {
                **unpaid_installment,
                "data_prevista_pagamento": APPLICATION_TIME - 30 * DAY,
            },
            {
                **unpaid_installment,
                "numero_parcela": 2,
                "data_prevista_pagamento": APPLICATION_TIME,
                "data_real_pagamento": APPLICATION_TIME - DAY,
            },
        ],
    )
    return index_by_key(features.scoring_features(spark, data_dir), "id_cliente")


def values(row, columns):
    return [row[column] for column in columns.split()]


def test_feature_sets_have_expected_sizes():
    assert [len(set(names)) for names in (FULL.numeric, FULL.categorical)] == [73, 17]
    assert [len(set(names)) for names in (REDUCED.numeric, REDUCED.categorical)] == [
        32,
        10,
    ]


def test_counts_only_prior_contracts_with_whole_day_lookback_windows(applicants):
    count_columns = (
        "qtd_contratos_previos qtd_contratos_3m qtd_contratos_6m qtd_contratos_12m"
    )
    assert values(applicants[RECENT], count_columns) == [6, 2, 4, 5]
    assert values(
        applicants[RECENT], "dias_desde_ultimo_contrato dias_desde_primeiro_contrato"
    ) == [0, 366]


def test_mode_breaks_ties_by_smallest_value(applicants):
    assert values(applicants[TIED], "produto_mais_freq canal_mais_freq") == [
        "a",
        "OUTROS",
    ]


def test_unpaid_installment_is_observed_with_null_delay(applicants):
    columns = "qtd_parcelas_observadas qtd_parcelas_validas pct_atraso_pos max_dias_atraso flag_sem_historico_pagamento"
    assert values(applicants[UNPAID], columns) == [1, 0, 0.0, None, 0]


@pytest.mark.parametrize("customer", [STRANGER, UNDATED])
def test_cold_start_has_zero_counts_and_null_means(applicants, customer):
    assert values(
        applicants[customer], "flag_sem_historico_credito flag_sem_historico_pagamento"
    ) == [1, 1]
    assert values(
        applicants[customer], "qtd_contratos_previos qtd_recusa_HC qtd_atraso_15"
    ) == [0, 0, 0]
    assert (
        values(
            applicants[customer],
            "taxa_aprovacao_hist valor_credito_medio_hist pct_pre_pagas",
        )
        == [None] * 3
    )


def test_division_by_zero_returns_null(applicants):
    ratio_columns = "valor_credito_sobre_renda_anual ltv_estimado qtd_parcelas_implicita filhos_por_membro"
    assert values(applicants[RECENT], ratio_columns) == [None] * 4


def test_features_do_not_leak_future_data(spark, unruly_dir, tmp_path):
    cutoff = parse_timestamp("2024-01-01")
    tables = read_extract(unruly_dir)

    def occurred_by_cutoff(timestamp):
        return timestamp is not None and timestamp <= cutoff

    snapshot_dir = write_extract(
        tmp_path,
        base_submissao=tables["base_submissao"],
        historico_emprestimos=[
            row
            for row in tables["historico_emprestimos"]
            if occurred_by_cutoff(row["data_decisao"])
        ],
        historico_parcelas=[
            (
                row
                if occurred_by_cutoff(row["data_real_pagamento"])
                else row | {"data_real_pagamento": None}
            )
            for row in run_sql(INSTALLMENTS_LATEST, unruly_dir)
            if occurred_by_cutoff(row["data_prevista_pagamento"])
        ],
    )
    queries = [features.contract_history_features, features.contract_history_modes]
    queries += [features.payment_history_leak_free, features.payment_history_features]
    masked_settings = DEFAULTS.with_overrides(["mask_later_payments=true"])
    full, snapshot = (
        run_queries_concurrently(spark, data_dir, *queries, settings=masked_settings)
        for data_dir in (unruly_dir, snapshot_dir)
    )

    def filter_to_cutoff(rows):
        return [
            row | {"qtd_pagas_depois": None}
            for row in rows
            if occurred_by_cutoff(row["ref_date"])
        ]

    for name, rows in full.items():
        assert len(filter_to_cutoff(rows)) > 100
        assert_same_rows(filter_to_cutoff(snapshot[name]), filter_to_cutoff(rows))


@pytest.mark.parametrize("session_name", ["spark", "strained_spark"])
def test_history_store_matches_reference_sql_for_training_and_scoring(
    request, session_name, unruly_dir, tmp_path
):
    session = request.getfixturevalue(session_name)
    portfolio = Portfolio(session, unruly_dir)
    outputs = Outputs(session, str(tmp_path))
    HistoryStore.write(portfolio.histories(), portfolio.customers, outputs)
    store = HistoryStore.load(outputs)
    applications_df = portfolio.training_applications()
    actual = store.request_features(
        applications_df.withColumnRenamed("data_decisao", "ref_date"),
        TRAINING_LEADING_COLUMNS,
    )
    assert_same_rows(actual, run_sql(TRAINING_FEATURES, unruly_dir))
    actual = store.request_features(portfolio.open_requests, SCORING_LEADING_COLUMNS)
    assert_same_rows(actual, run_sql(SCORING_FEATURES, unruly_dir))


def test_single_applicant_lookup_reads_only_one_bucket(spark, unruly_dir, tmp_path):
    portfolio = Portfolio(spark, unruly_dir)
    store = HistoryStore.write(
        portfolio.histories(),
        portfolio.customers,
        Outputs(spark, str(tmp_path)),
        buckets=8,
    )
    customer_bucket = (
        store.register.where(f"id_cliente = {SKEWED_CUSTOMER_ID}").first().bucket
    )
    other_bucket_files = [
        path
        for path in tmp_path.glob("*/bucket=*/*.parquet")
        if path.parent.name != f"bucket={customer_bucket}"
    ]
    assert len(other_bucket_files) == 14
    for path in other_bucket_files:
        path.write_text("deliberately corrupted, so that any read of it would fail")
    actual = store.request_features(
        portfolio.open_requests.where(f"id_cliente = {SKEWED_CUSTOMER_ID}"),
        SCORING_LEADING_COLUMNS,
    )
    assert_same_rows(
        actual,
        run_sql(
            f"FROM ({SCORING_FEATURES}) WHERE id_cliente = {SKEWED_CUSTOMER_ID}",
            unruly_dir,
        ),
    )
    assert (
        store.request_features(
            portfolio.open_requests.where("false"), SCORING_LEADING_COLUMNS
        ).collect()
        == []
    )


def test_history_store_is_rebuilt_only_when_history_changes(
    spark, tmp_path, monkeypatch
):
    write_calls = []
    original_write = HistoryStore.write
    monkeypatch.setattr(
        HistoryStore,
        "write",
        lambda *args: write_calls.append(args) or original_write(*args),
    )
    settings = DEFAULTS.with_overrides([f"paths.output_dir={tmp_path / 'outputs'}"])
    contracts = [
        {
            "id_contrato": age,
            "id_cliente": 1,
            "data_decisao": APPLICATION_TIME - age * DAY,
        }
        for age in (30, 20, 10)
    ]
    application = {"id_cliente": 1, "data_solicitacao": APPLICATION_TIME - 25 * DAY}
    data_dir = write_extract(
        tmp_path, base_submissao=[application], historico_emprestimos=contracts[:2]
    )

    def get_contract_and_write_counts():
        [row] = (
            features.stored_scoring_features(spark, data_dir, settings)
            .select("qtd_contratos_previos")
            .collect()
        )
        return row[0], len(write_calls)

    assert get_contract_and_write_counts() == (1, 1)
    write_table(
        tmp_path / "base_submissao.parquet",
        "base_submissao",
        [application | {"data_solicitacao": APPLICATION_TIME}],
    )
    assert get_contract_and_write_counts() == (2, 1)
    write_table(
        tmp_path / "historico_emprestimos.parquet", "historico_emprestimos", contracts
    )
    assert get_contract_and_write_counts() == (3, 2)


def test_published_catalog_describes_every_feature(spark, almost_empty_dir, tmp_path):
    features.feature_catalog(
        spark,
        almost_empty_dir,
        DEFAULTS.with_overrides([f"paths.output_dir={tmp_path}"]),
    )
    catalog = read_csv(tmp_path / "feature_catalog" / "catalog.csv")
    assert (
        len(catalog) == 360
        and set(catalog.feature) == set(FULL.columns)
        and catalog.description.nunique() == 90
    )
