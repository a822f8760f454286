"""Names of the model features."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

MISSING_CATEGORY = "OUTROS"

# Registry columns used directly as features. No other feature derives from them, so an extract may omit them.
OPTIONAL_COLUMNS = (
    "sexo",
    "tipo_renda",
    "tipo_organizacao",
    "nivel_educacao",
    "estado_civil",
    "tipo_moradia",
)


@dataclass(frozen=True)
class FeatureSet:
    """Feature names. An ``exploratory`` set uses unrounded age and payment histories with no point-in-time cutoff."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    exploratory: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def numeric_only(self) -> Self:
        return replace(self, categorical=())

    def categorical_only(self) -> Self:
        return replace(self, numeric=())

    def absent_from(self, columns: Collection[str]) -> list[str]:
        """Return the optional features missing from ``columns``, sorted by name."""
        return sorted(
            name
            for name in self.categorical
            if name in OPTIONAL_COLUMNS and name not in columns
        )

    def present_in(self, columns: Collection[str]) -> Self:
        missing = self.absent_from(columns)
        return replace(
            self,
            categorical=tuple(name for name in self.categorical if name not in missing),
        )


# The main model's 73 numeric and 17 categorical features, grouped by source: customer,
# request, contract history and payment history.
FULL = FeatureSet(
    numeric=(
        "idade",
        "qtd_filhos",
        "qtd_membros_familia",
        "renda_anual",
        "renda_mensal",
        "dependentes",
        "dependentes_por_renda_mensal",
        "filhos_por_membro",
        "flag_possui_bens",
        "nota_regiao_cliente",
        "nota_regiao_cliente_cidade",
        "nota_regiao_diff",
        "flag_ocupacao_missing",
        "flag_idade_fora_padrao",
        "valor_credito",
        "valor_bem",
        "valor_parcela",
        "hora_solicitacao",
        "valor_credito_sobre_renda_anual",
        "valor_credito_sobre_renda_mensal",
        "valor_parcela_sobre_renda_mensal",
        "ltv_estimado",
        "flag_valor_bem_missing",
        "flag_credito_maior_que_bem",
        "qtd_parcelas_implicita",
        "flag_fim_de_semana",
        "flag_revolving",
        "flag_consumer",
        "qtd_contratos_previos",
        "qtd_aprovados_prev",
        "qtd_recusados_prev",
        "qtd_cancelados_prev",
        "qtd_unused_offer_prev",
        "qtd_contratos_3m",
        "qtd_contratos_6m",
        "qtd_contratos_12m",
        "dias_desde_ultimo_contrato",
        "dias_desde_primeiro_contrato",
        "valor_credito_medio_hist",
        "valor_credito_max_hist",
        "valor_parcela_medio_hist",
        "qtd_parcelas_media_hist",
        "pct_seguro_hist",
        "qtd_recusa_HC",
        "qtd_recusa_LIMIT",
        "qtd_recusa_SCO",
        "qtd_recusa_SCOFR",
        "qtd_recusa_VERIF",
        "qtd_recusa_SYSTEM",
        "taxa_aprovacao_hist",
        "taxa_recusa_hist",
        "taxa_cancelamento_hist",
        "flag_sem_historico_credito",
        "qtd_parcelas_observadas",
        "qtd_parcelas_validas",
        "max_dias_atraso",
        "media_dias_atraso",
        "qtd_atraso_pos",
        "qtd_atraso_5",
        "qtd_atraso_15",
        "qtd_atraso_30",
        "qtd_atraso_60",
        "qtd_pre_pagas",
        "media_dias_pre_pagamento",
        "max_dias_pre_pagamento",
        "pct_atraso_pos",
        "pct_atraso_15",
        "pct_atraso_30",
        "pct_pre_pagas",
        "flag_perfil_disciplinado",
        "flag_ja_teve_atraso_15",
        "flag_ja_teve_atraso_30",
        "flag_sem_historico_pagamento",
    ),
    categorical=(
        "sexo",
        "tipo_renda",
        "ocupacao",
        "tipo_organizacao",
        "nivel_educacao",
        "estado_civil",
        "tipo_moradia",
        "possui_carro",
        "possui_imovel",
        "tipo_contrato",
        "dia_semana_solicitacao",
        "periodo_dia_solicitacao",
        "faixa_idade",
        "produto_mais_freq",
        "canal_mais_freq",
        "tipo_contrato_mais_freq",
        "motivo_recusa_mais_freq",
    ),
)

# The 32 numeric and 10 categorical features of the design study.
REDUCED = FeatureSet(
    numeric=(
        "idade",
        "qtd_filhos",
        "qtd_membros_familia",
        "renda_anual",
        "renda_mensal",
        "dependentes",
        "dependentes_por_renda_mensal",
        "flag_possui_bens",
        "flag_ocupacao_missing",
        "flag_sem_historico_credito",
        "valor_credito",
        "valor_bem",
        "valor_parcela",
        "valor_credito_sobre_renda_anual",
        "valor_parcela_sobre_renda_mensal",
        "qtd_parcelas_implicita",
        "ltv_estimado",
        "flag_valor_bem_missing",
        "flag_revolving",
        "flag_consumer",
        "qtd_contratos_previos",
        "qtd_aprovados_prev",
        "taxa_aprovacao_hist",
        "valor_credito_max_hist",
        "valor_credito_medio_hist",
        "dias_desde_ultimo_contrato",
        "dias_desde_primeiro_contrato",
        "max_dias_atraso",
        "media_dias_atraso",
        "qtd_atraso_15",
        "pct_atraso_15",
        "flag_sem_historico_pagamento",
    ),
    categorical=(
        "sexo",
        "tipo_renda",
        "ocupacao",
        "tipo_organizacao",
        "nivel_educacao",
        "estado_civil",
        "tipo_moradia",
        "possui_carro",
        "possui_imovel",
        "tipo_contrato",
    ),
    exploratory=True,
)
