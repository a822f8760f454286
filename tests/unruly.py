"""Generate a small random extract of schema-valid edge cases. All data is synthetic.

The data is skewed, with one customer holding a third of the history records. Timestamps fall on and around
every boundary, and columns often contain nulls, NaNs, duplicates or misspellings wherever these are allowed.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import write_extract

NAN = float("nan")
SKEWED_CUSTOMER_ID = 5_000_000_000

CONTRACT_TYPES = ["Cash loans", "Consumer loans", "Revolving loans"] * 3 + [
    "XNA",
    "xna",
    "cash loans",
    None,
]
STATUSES = ["Approved"] * 12 + [
    "Refused",
    "Refused",
    "Canceled",
    "Unused offer",
    "approved",
    None,
]
WEEKDAYS = ["MONDAY", "SATURDAY", "SUNDAY", "sunday", None]
TEXTS = [
    "a",
    "b",
    "B",
    "b ",
    "",
    "OUTROS",
    "á",
    "á",
    "～",
    "\U0001f600",
    'it\'s ${x} \\ "q";\n',
    None,
]
DATE_STRINGS = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-05",
    " 2024-01-05",
    "2024-01-05\n",
    "0000-00-00",
    "",
    "hoje",
    None,
]
AMOUNTS = [0.0, 12.5, 100.0, 100.0, 250.25, 4000.0, -8.0, NAN, None]

BOUNDARY_DATES = "2020-01-01 2023-12-31 2024-01-01 2024-06-30 2024-07-01 2024-09-08 2024-10-22 2025-01-23".split()
TIME_OFFSETS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=13),
]


def write_edge_case_extract(folder, seed=7):
    rng = random.Random(seed)
    ids = [SKEWED_CUSTOMER_ID + offset for offset in range(60)]
    contracts = [
        _generate_contract(rng, 70_000_000_000 + offset, ids) for offset in range(420)
    ]
    unmatched_contracts = [
        {**rng.choice(contracts), "id_contrato": contract_id}
        for contract_id in range(5)
    ]
    return write_extract(
        folder,
        base_cadastral=[
            _generate_customer(rng, customer_id) for customer_id in ids[:52]
        ],
        base_submissao=[
            _generate_application(rng, customer_id)
            for customer_id in [*ids[:20], *ids[30:], 1, 2, 3]
        ],
        historico_emprestimos=contracts,
        historico_parcelas=[
            record
            for contract in contracts + unmatched_contracts
            for record in _generate_installments(rng, contract, ids)
        ],
        scored=list(_generate_scores(rng)),
        escores_recebidos=[
            {
                "id_cliente": customer_id,
                "p": rng.choice(
                    [rng.random()] * 9 + [0.0, 1.0, 0.25, NAN, None, -1.0, 1.2]
                ),
            }
            for customer_id in [*ids[2:], 1, 2, *ids[5:9], ids[5], None, None, 99]
        ]
        + [{}],
        dicionario_dados=[
            {
                "base": rng.choice(
                    [
                        "base_cadastral",
                        "base_submissao",
                        "Base_cadastral",
                        "#nota",
                        "",
                        None,
                    ]
                ),
                "coluna": rng.choice(
                    [
                        "id_cliente",
                        "sexo",
                        "sexo ",
                        "valor_bem",
                        "a;b",
                        "x\r\ny",
                        "",
                        None,
                    ]
                ),
                "descricao": rng.choice([*TEXTS, "um\rdois", '"', "fim\\"]),
            }
            for _ in range(80)
        ],
    )


def _generate_timestamp(rng):
    if rng.random() < 0.04:
        return None
    days_before = rng.choice(
        [0, 0, 0, 1, 30, 90, 91, 180, 181, 365, 366, rng.randrange(900)]
    )
    return (
        datetime.fromisoformat(rng.choice(BOUNDARY_DATES))
        - timedelta(days=days_before)
        + rng.choice(TIME_OFFSETS)
    )


def _shift_timestamp(rng, timestamp, day_offsets):
    if timestamp is None or rng.random() < 0.06:
        return None
    return (
        timestamp + timedelta(days=rng.choice(day_offsets)) + rng.choice(TIME_OFFSETS)
    )


def _generate_customer(rng, customer_id):
    text_columns = (
        "sexo",
        "tipo_renda",
        "ocupacao",
        "tipo_organizacao",
        "nivel_educacao",
        "estado_civil",
        "tipo_moradia",
    )
    numeric_columns = (
        "qtd_filhos",
        "qtd_membros_familia",
        "nota_regiao_cliente",
        "nota_regiao_cliente_cidade",
    )
    return {
        "id_cliente": customer_id,
        "data_nascimento": rng.choice(
            [date(rng.randrange(1895, 2030), 7, 1), date(1999, 7, 1), None]
        ),
        "renda_anual": rng.choice([*AMOUNTS, 3000.0]),
        **{name: rng.choice(TEXTS) for name in text_columns},
        **{name: rng.choice([0, 1, 2, 3, None]) for name in numeric_columns},
        **{
            name: rng.choice(["Y", "N", "y", None])
            for name in ("possui_carro", "possui_imovel")
        },
    }


def _generate_request(rng):
    return {
        "tipo_contrato": rng.choice(CONTRACT_TYPES),
        "dia_semana_solicitacao": rng.choice(WEEKDAYS),
        "hora_solicitacao": rng.choice([-1, 0, 5, 6, 11, 12, 17, 18, 23, 24, None]),
        **{
            name: rng.choice(AMOUNTS)
            for name in ("valor_credito", "valor_bem", "valor_parcela")
        },
    }


def _generate_application(rng, customer_id):
    return {
        "id_cliente": customer_id,
        "data_solicitacao": _generate_timestamp(rng),
        **_generate_request(rng),
    }


def _generate_contract(rng, contract_id, customer_ids):
    decided_at = _generate_timestamp(rng)
    return {
        "id_contrato": contract_id,
        "id_cliente": (
            SKEWED_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(customer_ids)
        ),
        "status_contrato": rng.choice(STATUSES),
        "data_decisao": decided_at,
        "data_primeiro_vencimento": _shift_timestamp(
            rng, decided_at, [0, 0, 30, 30, 30, 90, 91, -1]
        ),
        "qtd_parcelas_planejadas": rng.choice([0.0, 6.0, 12.0, NAN, None]),
        "flag_seguro_contratado": rng.choice([0.0, 1.0, NAN, None]),
        "motivo_recusa": rng.choice(
            ["HC", "LIMIT", "SCO", "SCOFR", "VERIF", "SYSTEM", "hc", None, None]
        ),
        **{name: rng.choice(TEXTS) for name in ("tipo_produto", "canal_venda")},
        "finalidade_emprestimo": rng.choice(
            [f"texto {rng.randrange(80)}", "longo " * 400, None]
        ),
        **{
            name: rng.choice(DATE_STRINGS)
            for name in (
                "data_liberacao",
                "data_ultimo_vencimento",
                "data_encerramento",
            )
        },
        **_generate_request(rng),
    }


def _generate_installments(rng, contract, customer_ids):
    first_due_at = contract["data_primeiro_vencimento"] or _generate_timestamp(rng)
    offsets_by_installment = {
        1: [0, 0, -3, -4, -40],
        2: [30, 33, 34],
        3: [61, 64],
        4: [94, 95],
        9: [250, 368, 369],
    }
    for installment_number, day_offsets in offsets_by_installment.items():
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 4])):
            due_at = _shift_timestamp(rng, first_due_at, day_offsets)
            record = {
                "id_contrato": contract["id_contrato"],
                "id_cliente": (
                    contract["id_cliente"]
                    if rng.random() < 0.9
                    else rng.choice(customer_ids)
                ),
                "numero_parcela": installment_number,
                "versao_parcela": rng.choice([1.0, 1.0, 2.0, 0.0, NAN, None]),
                "data_prevista_pagamento": due_at,
                "data_real_pagamento": _shift_timestamp(
                    rng,
                    due_at or first_due_at,
                    [-20, -9, -1, 0, 1, 2, 5, 6, 15, 16, 31, 61],
                ),
                "valor_previsto_parcela": rng.choice(AMOUNTS),
                "valor_pago_parcela": rng.choice(AMOUNTS),
            }
            yield from [record] * rng.choice([1] * 9 + [2])
            if rng.random() < 0.05:
                yield {
                    **record,
                    "valor_pago_parcela": rng.choice(AMOUNTS),
                    "id_cliente": rng.choice(customer_ids[:2]),
                }


def _generate_scores(rng):
    for loan_index in range(360):
        risk = rng.random()
        outcome = {
            "id": loan_index * 7919 % 1009,
            "split": rng.choice(["train", "val", "test"] * 5 + ["Test"]),
            "segment": rng.choice(CONTRACT_TYPES),
            "y": int(rng.random() < 0.1 + risk / 2),
            "y2": rng.choice([-1, 0, 0, 1]),
            "data_decisao": rng.choice(
                [date(2024, rng.choice([1, 2, 3, 7, 9]), 28), date(2023, 12, 31), None]
            ),
        }
        scores = {
            "champion": rng.choice([round(risk, 2)] * 12 + [None, NAN, 1.5, -0.5]),
            "narrow": 0.004 + risk * rng.random() / 1000,
            "coarse": rng.choice([0.25, 0.25, round(risk * 4) / 4]),
            "constant": 0.125,
            "inverted": 1 - risk,
            "no_bads": None if outcome["y"] else risk,
            "no_val": None if outcome["split"] == "val" else risk,
            "single": risk if loan_index == 0 else None,
        }
        for model, p in scores.items():
            if model == "single" or rng.random() < 0.95:
                yield {**outcome, "model": model, "p": p}
