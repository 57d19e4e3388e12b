"""Layouts of the registry tables and of the tables this library produces.

The registry publishes its files without a header, so every layout here is
positional: the order of the names is the order of the fields in a record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 30 fields of an establishment record, in file order.
ESTABLISHMENT_COLUMNS = [
    "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "MATRIZ_FILIAL", "NOME_FANTASIA",
    "SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL", "MOTIVO_SITUACAO_CADASTRAL",
    "NOME_CIDADE_EXTERIOR", "PAIS", "DATA_INICIO_ATIVIDADES", "CNAE_PRINCIPAL",
    "CNAE_SECUNDARIA", "TIPO_LOGRADOURO", "LOGRADOURO", "NUMERO", "COMPLEMENTO",
    "BAIRRO", "CEP", "UF", "MUNICIPIO", "DDD1", "TELEFONE_1", "DDD2", "TELEFONE_2",
    "DDD_FAX", "FAX", "EMAIL", "SITUACAO_ESPECIAL", "DATA_SITUACAO_ESPECIAL",
]

# The 21 establishment fields kept after ingest, in file order.
KEPT_ESTABLISHMENT_COLUMNS = [
    "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "MATRIZ_FILIAL", "NOME_FANTASIA",
    "SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL", "MOTIVO_SITUACAO_CADASTRAL",
    "DATA_INICIO_ATIVIDADES", "CNAE_PRINCIPAL", "CNAE_SECUNDARIA",
    "TIPO_LOGRADOURO", "LOGRADOURO", "NUMERO", "COMPLEMENTO", "BAIRRO",
    "CEP", "UF", "MUNICIPIO", "DDD1", "TELEFONE_1",
]

# The 7 fields of a company record, in file order.
COMPANY_COLUMNS = [
    "CNPJ_BASICO", "RAZAO_SOCIAL", "NATUREZA_JURIDICA", "QUALIFICACAO_RESPONSAVEL",
    "CAPITAL_SOCIAL", "PORTE", "ENTE_FEDERATIVO",
]

# Columns of the municipality crosswalk, by position.
CROSSWALK_COLUMNS = ["SIAFI", "IBGE", "MUNICIPIO_NOME", "UF"]

# Columns every per-state coordinate file must carry.
COORDINATE_REQUIRED_COLUMNS = ["COD_MUNICIPIO", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE"]

# Columns added to establishments by geocoding.
GEO_COLUMNS = ["CNPJ", "LATITUDE", "LONGITUDE"]

# Geocoding stages, in the order they are tried.
STAGE_EXACT = "exact"
STAGE_NEAREST = "nearest"
STAGE_FALLBACK = "fallback"
STAGE_NONE = "none"
STAGES = [STAGE_EXACT, STAGE_NEAREST, STAGE_FALLBACK]

# Table types of the landing area and the text that marks their archives.
TABLE_TYPES = {"ESTABELE": "establishments", "EMPRE": "companies"}

# Status code of an active establishment.
ACTIVE_STATUS = "02"

# State code of establishments abroad; they are kept but never geocoded.
ABROAD_STATE = "EX"


def string_schema(names: list[str]) -> StructType:
    """All-string, nullable layout for positional text records."""
    return StructType([StructField(n, StringType(), True) for n in names])


ESTABLISHMENT_SCHEMA = string_schema(ESTABLISHMENT_COLUMNS)
COMPANY_SCHEMA = string_schema(COMPANY_COLUMNS)

STAGED_ESTABLISHMENT_COLUMNS = ["snapshot", "archive", *KEPT_ESTABLISHMENT_COLUMNS]
STAGED_COMPANY_COLUMNS = ["snapshot", "archive", *COMPANY_COLUMNS]
STAGED_ESTABLISHMENT_SCHEMA = string_schema(STAGED_ESTABLISHMENT_COLUMNS)
STAGED_COMPANY_SCHEMA = string_schema(STAGED_COMPANY_COLUMNS)

CROSSWALK_SCHEMA = StructType([
    StructField("SIAFI", LongType(), True),
    StructField("IBGE", LongType(), True),
    StructField("MUNICIPIO_NOME", StringType(), True),
    StructField("UF", StringType(), True),
])

LEDGER_SCHEMA = StructType([
    StructField("snapshot", StringType(), False),
    StructField("archive", StringType(), False),
    StructField("rows_read", LongType(), True),
    StructField("rows_kept", LongType(), True),
])

COORDINATE_SCHEMA = StructType([
    StructField("UF", StringType(), True),
    StructField("COD_MUNICIPIO", LongType(), True),
    StructField("CEP", StringType(), True),
    StructField("NUM_ENDERECO", StringType(), True),
    StructField("LATITUDE", DoubleType(), True),
    StructField("LONGITUDE", DoubleType(), True),
])

AUDIT_SCHEMA = StructType([
    StructField("archive", StringType(), True),
    StructField("status", StringType(), True),
    StructField("rows_read", LongType(), True),
    StructField("rows_kept", LongType(), True),
    StructField("error", StringType(), True),
])

BOOL = BooleanType()
