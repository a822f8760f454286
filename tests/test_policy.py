from dataclasses import replace

import pytest

from riskloom import DEFAULTS
from riskloom.operators import submission
from riskloom.operators.policy import Thresholds, apply_policy
from riskloom.operators.quality import DataQualityError
from riskloom.plans import policy
from riskloom.settings import Paths
from riskloom.sources.outputs import Outputs
from tests.support import index_by_key, create_df, collect_records, write_extract

COLD_START_REASON = "cold-start: aprovar com limite reduzido"


def test_band_upper_bounds_are_inclusive_and_only_green_cold_starts_are_downgraded(
    spark,
):
    expected = {
        (0.1, 0): ("verde", "aprovar_automatico", "PD baixa"),
        (0.1, 1): ("amarela", "aprovar_com_ajuste", COLD_START_REASON),
        (0.2, 1): ("amarela", "aprovar_com_ajuste", "PD intermediaria"),
        (0.3, 1): ("laranja", "analise_manual", "PD alta, comportamento limitrofe"),
        (0.31, 0): ("vermelha", "rejeitar", "PD elevada"),
        (None, 1): (None, None, None),
    }
    applicants_df = create_df(
        spark,
        "probabilidade_inadimplencia double, flag_sem_historico_credito int",
        expected,
    )
    decisions = apply_policy(
        applicants_df, Thresholds(0.1, 0.2, 0.3, 0.7, 0.9, 0.97)
    ).collect()
    assert {
        row[:2]: (row.faixa_risco, row.decisao_sugerida, row.motivo_principal)
        for row in decisions
    } == expected


def test_policy_raises_without_validation_scores(spark, tmp_path):
    with pytest.raises(DataQualityError, match="validation scores"):
        policy.credit_policy_decisions(spark, write_extract(tmp_path))


def test_every_received_row_is_exported_or_rejected_with_reason(spark, tmp_path):
    expected = [
        (1, 0.0, None),
        (2, 1.0, None),
        (3, 0.5, "repeated_id"),
        (3, 0.5, "repeated_id"),
        (4, None, "null_probability"),
        (5, 1.2, "out_of_range"),
        (9, 0.5, "unknown_id"),
        (None, None, "null_id"),
    ]
    folder = write_extract(
        tmp_path / "data",
        base_submissao=[{"id_cliente": customer_id} for customer_id in range(1, 7)],
        escores_recebidos=[
            {"id_cliente": customer_id, "p": p} for customer_id, p, _ in expected
        ],
    )
    exported_df = policy.submission_export(
        spark, folder, replace(DEFAULTS, paths=Paths(output_dir=str(tmp_path)))
    )
    rejected_df = Outputs(spark, str(tmp_path / "submission_export")).read_csv(
        "rejected.csv", "id_cliente bigint, p double, failed_check string"
    )
    actual = [(*row, None) for row in exported_df.collect()] + [
        tuple(row) for row in rejected_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_invalid_submission_reports_all_violations_and_fails_validation(spark):
    df = create_df(
        spark,
        submission.SUBMISSION_SCHEMA,
        [(1, 0.5), (1, 1.2), (None, float("nan")), (7, None)],
    )
    applications_df = create_df(spark, "id_cliente bigint", [(1,), (2,), (3,)])
    report = index_by_key(
        collect_records(
            submission.audit_submission(df, ["p", "id_cliente"], applications_df)
        ),
        "check_name",
    )
    assert {name: row["n_violations"] for name, row in report.items()} == {
        "columns": 1,
        "null_id": 1,
        "repeated_id": 1,
        "null_probability": 2,
        "out_of_range": 1,
        "missing_id": 2,
        "extra_id": 1,
    }
    with pytest.raises(DataQualityError, match="missing_id"):
        submission.require_valid_submission(
            df, submission.SUBMISSION_COLUMNS, applications_df
        )
