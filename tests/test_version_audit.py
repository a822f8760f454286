"""Test that the duplicate installment audit keeps task size bounded regardless of record count."""

import re

from riskloom.operators.quality import audit_versions
from riskloom.operators.slices import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from tests.support import get_final_plan, new_session_with_conf


def generate_installments(session, num_rows, contract_id_expr):
    due_date_expr = "timestamp('2024-01-01')"
    return session.range(num_rows).selectExpr(
        f"{contract_id_expr} AS id_contrato",
        "int(id div 1000000) AS numero_parcela",
        "double(nullif(id % 2, 0)) AS versao_parcela",
        f"{due_date_expr} AS data_prevista_pagamento",
        f"{due_date_expr} + id % 2 * INTERVAL 9 DAYS AS data_real_pagamento",
    )


def test_audit_shuffles_once_with_size_based_partition_count(spark):
    session = new_session_with_conf(spark, {TASK_ROWS_CONF: "90"})
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    audit_df = audit_versions(
        generate_installments(session, 90 * num_partitions, "2 * id div 3"), 5
    )
    plan = get_final_plan(audit_df).partition("== Initial Plan ==")[0]
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan) == [
        str(num_partitions)
    ]
    assert [tuple(row[2:]) for row in audit_df.collect()] == [
        (2, 2, 2, 1.0, 1, True)
    ] * 30 * num_partitions


def test_skewed_contract_is_audited_separately_with_same_results(spark):
    session = new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: "20"})
    audit_df = audit_versions(
        generate_installments(session, 1004, "if(id < 1000, 0, id div 2)"), 5
    )
    assert "Union" in get_final_plan(audit_df)
    expected = [
        (0, 0, 1000, 2, 2, 1.0, 500, True),
        *((contract_id, 0, 2, 2, 2, 1.0, 1, True) for contract_id in (500, 501)),
    ]
    assert sorted(map(tuple, audit_df.collect())) == expected
