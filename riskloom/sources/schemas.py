"""Names and schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "base_cadastral"
APPLICATIONS = "base_submissao"
CONTRACTS = "historico_emprestimos"
INSTALLMENTS = "historico_parcelas"
DICTIONARY = "dicionario_dados"
SCORE_LOG = "scored"
RECEIVED_SCORES = "escores_recebidos"

RAW_TABLES = (CUSTOMERS, APPLICATIONS, CONTRACTS, INSTALLMENTS)

DATE_COLUMN_PREFIX = "data_"


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


SCHEMAS = {
    CUSTOMERS: _build_schema(
        id_cliente=LongType,
        sexo=StringType,
        data_nascimento=DateType,
        qtd_filhos=IntegerType,
        qtd_membros_familia=IntegerType,
        renda_anual=DoubleType,
        tipo_renda=StringType,
        ocupacao=StringType,
        tipo_organizacao=StringType,
        nivel_educacao=StringType,
        estado_civil=StringType,
        tipo_moradia=StringType,
        possui_carro=StringType,
        possui_imovel=StringType,
        nota_regiao_cliente=IntegerType,
        nota_regiao_cliente_cidade=IntegerType,
    ),
    APPLICATIONS: _build_schema(
        id_cliente=LongType,
        data_solicitacao=TimestampNTZType,
        dia_semana_solicitacao=StringType,
        hora_solicitacao=IntegerType,
        tipo_contrato=StringType,
        valor_credito=DoubleType,
        valor_bem=DoubleType,
        valor_parcela=DoubleType,
    ),
    CONTRACTS: _build_schema(
        id_contrato=LongType,
        id_cliente=LongType,
        tipo_contrato=StringType,
        status_contrato=StringType,
        data_decisao=TimestampNTZType,
        data_liberacao=DateType,
        data_primeiro_vencimento=TimestampNTZType,
        data_ultimo_vencimento_original=DateType,
        data_ultimo_vencimento=DateType,
        data_encerramento=DateType,
        valor_solicitado=DoubleType,
        valor_credito=DoubleType,
        valor_bem=DoubleType,
        valor_parcela=DoubleType,
        valor_entrada=DoubleType,
        percentual_entrada=DoubleType,
        qtd_parcelas_planejadas=DoubleType,
        taxa_juros_padrao=DoubleType,
        taxa_juros_promocional=DoubleType,
        tipo_pagamento=StringType,
        finalidade_emprestimo=StringType,
        tipo_cliente=StringType,
        faixa_rendimento=StringType,
        tipo_portfolio=StringType,
        tipo_produto=StringType,
        categoria_bem=StringType,
        combinacao_produto=StringType,
        setor_vendedor=StringType,
        canal_venda=StringType,
        area_venda=IntegerType,
        dia_semana_solicitacao=StringType,
        hora_solicitacao=IntegerType,
        flag_ultima_solicitacao_contrato=StringType,
        flag_ultima_solicitacao_dia=IntegerType,
        motivo_recusa=StringType,
        acompanhantes_cliente=StringType,
        flag_seguro_contratado=DoubleType,
    ),
    INSTALLMENTS: _build_schema(
        id_contrato=LongType,
        id_cliente=LongType,
        versao_parcela=DoubleType,
        numero_parcela=IntegerType,
        data_prevista_pagamento=TimestampNTZType,
        data_real_pagamento=TimestampNTZType,
        valor_previsto_parcela=DoubleType,
        valor_pago_parcela=DoubleType,
    ),
    DICTIONARY: _build_schema(base=StringType, coluna=StringType, descricao=StringType),
    SCORE_LOG: _build_schema(
        id=LongType,
        model=StringType,
        split=StringType,
        segment=StringType,
        y=IntegerType,
        y2=IntegerType,
        p=DoubleType,
        data_decisao=DateType,
    ),
    RECEIVED_SCORES: _build_schema(id_cliente=LongType, p=DoubleType),
}
