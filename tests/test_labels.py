"""Boundary tests for the label rules, using hand-crafted contracts."""

from datetime import timedelta

import pytest

from riskloom import DEFAULTS
from riskloom.plans import intake, labels
from tests.support import (
    parse_timestamp,
    index_by_key,
    run_queries_concurrently,
    write_extract,
)

SNAPSHOT_DATE = parse_timestamp("2025-02-22")
DAY = timedelta(days=1)


def make_case(
    first_due=parse_timestamp("2023-06-01"),
    gap=30,
    payments=((1, 0, 0, 1.0),),
    **overrides,
):
    """Build a contract and its installments. Each payment is (number, days due after first_due, days late, version)."""
    dates = {
        "data_decisao": first_due - gap * DAY,
        "data_primeiro_vencimento": first_due,
    }
    records = [
        {
            "numero_parcela": number,
            "versao_parcela": version,
            "data_prevista_pagamento": first_due + offset * DAY,
            "data_real_pagamento": (
                None if days_late is None else first_due + (offset + days_late) * DAY
            ),
        }
        for number, offset, days_late, version in payments
    ]
    return {"status_contrato": "Approved"} | dates | overrides, records


# Each case has an expected primary and secondary label; None means the contract is excluded from that output.
CASES = {
    "five days late": (make_case(payments=[(1, 0, 5.9, 1.0)]), 0, 0),
    "six days late": (make_case(payments=[(1, 0, 6, 1.0)]), 1, 0),
    "fifteen days late": (make_case(payments=[(1, 0, 15, 1.0)]), 1, 0),
    "sixteen days late": (make_case(payments=[(1, 0, 16, 1.0)]), 1, 1),
    "early": (make_case(payments=[(1, 0, -3, 1.0)]), 0, 0),
    "unpaid": (make_case(payments=[(1, 0, None, 1.0)]), 0, 0),
    "corrected": (
        make_case(
            payments=[
                (1, 0, 40, None),
                (1, 0, 0, 3.0),
                (1, 0, 40, 1.0),
                (1, 0, 40, float("nan")),
            ]
        ),
        0,
        0,
    ),
    "only unversioned": (make_case(payments=[(1, 0, 9, None)]), 1, 0),
    "paid in two goes": (make_case(payments=[(1, 0, -2, 1.0), (1, 0, 8, 1.0)]), 1, 0),
    "no first installment": (make_case(payments=[(2, 30, 20, 1.0)]), None, 1),
    "due an hour before the decision": (make_case(gap=-1 / 24), None, None),
    "due at the decision": (make_case(gap=0), 0, 0),
    "due after 90 days": (make_case(gap=90.9), 0, 0),
    "due after 91 days": (make_case(gap=91), None, None),
    "just mature": (make_case(first_due=SNAPSHOT_DATE - 30 * DAY), 0, None),
    "not yet mature": (make_case(first_due=SNAPSHOT_DATE - 29.9 * DAY), None, None),
    "three months just mature": (make_case(first_due=SNAPSHOT_DATE - 123 * DAY), 0, 0),
    "late before the window": (
        make_case(payments=[(1, 0, 0, 1.0), (2, -4, 20, 1.0)]),
        0,
        0,
    ),
    "late as the window opens": (
        make_case(payments=[(1, 0, 0, 1.0), (2, -3, 20, 1.0)]),
        0,
        1,
    ),
    "late as the window closes": (
        make_case(payments=[(1, 0, 0, 1.0), (4, 94, 20, 1.0)]),
        0,
        1,
    ),
    "late after the window": (
        make_case(payments=[(1, 0, 0, 1.0), (4, 95, 20, 1.0)]),
        0,
        0,
    ),
    "unknown type": (make_case(tipo_contrato="XNA"), None, None),
    "lower-case type": (make_case(tipo_contrato="xna"), 0, 0),
    "refused": (make_case(status_contrato="Refused"), None, None),
}
IDS = {name: index for index, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    contracts, installments = [], []
    for name, ((contract, records), *_) in CASES.items():
        ids = {"id_contrato": IDS[name], "id_cliente": 1}
        contracts.append(contract | ids)
        installments += [record | ids for record in records]
    folder = tmp_path_factory.mktemp("labels")
    return write_extract(
        folder, historico_emprestimos=contracts, historico_parcelas=installments
    )


@pytest.fixture(scope="module")
def targets(spark, folder):
    results = run_queries_concurrently(
        spark, folder, labels.label_fpd5, labels.label_ever15mob03
    )
    return [
        {row["id_contrato"]: row[f"target_{name}"] for row in results[f"label_{name}"]}
        for name in ("fpd5", "ever15mob03")
    ]


@pytest.mark.parametrize("name", CASES)
def test_labels_match_expected_values(targets, name):
    assert [target.get(IDS[name]) for target in targets] == list(CASES[name][1:])


def test_label_rules_are_configurable(spark, folder):
    settings = DEFAULTS.with_overrides(
        [
            "first_payment.late_after_days=4",
            "first_payment.unpaid_is_bad=true",
            "cohort.snapshot=2025-02-23",
            "cohort.statuses=Approved,Refused",
            "cohort.max_gap_days=91",
            "cleaning.drop_unknown_type=false",
        ]
    )
    result = index_by_key(labels.label_fpd5(spark, folder, settings), "id_contrato")
    affected_cases = [
        "five days late",
        "unpaid",
        "not yet mature",
        "refused",
        "due after 91 days",
        "unknown type",
    ]
    assert [result[IDS[name]]["target_fpd5"] for name in affected_cases] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_split_summary_includes_empty_splits_and_logs_warning(spark, folder, caplog):
    full_history_settings = DEFAULTS.with_overrides(["splits.train_start="])
    summary = index_by_key(
        labels.temporal_split_summary(spark, folder, full_history_settings), "split"
    )
    assert summary["val"]["n"] == summary["none"]["n"] == 0
    assert caplog.messages == ["split val is empty"]


def test_cleaning_logs_row_counts_and_ignores_missing_columns(spark, folder, caplog):
    settings = DEFAULTS.with_overrides(
        ["cleaning.drop_columns=area_venda,no_such_column"]
    )
    with caplog.at_level("INFO", "riskloom"):
        cleaned_df = intake.contracts_clean(spark, folder, settings)
    assert (
        "area_venda" not in cleaned_df.columns
        and "data_liberacao" in cleaned_df.columns
    )
    assert f"{len(CASES)} rows before cleaning, {len(CASES) - 1} after" in caplog.text
