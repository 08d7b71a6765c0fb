"""Schemas of the landing and raw tables, with columns in table order."""

SHEETS_TYPE = "array<struct<sheet_name:string,grid:array<array<string>>>>"

_RESPONSE = {"fetched_at": "timestamp", "http_status": "int", "body": "string"}

LANDING_TABLES = {
    "crop_workbooks": {
        "workbook_id": "bigint",
        "produto": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "content_type": "string",
        "leading_bytes": "binary",
        "sheets": SHEETS_TYPE,
    },
    "station_responses": {
        "response_id": "bigint",
        "station_type": "string",
        "page_token": "string",
        **_RESPONSE,
    },
    "reading_responses": {
        "response_id": "bigint",
        "cd_estacao": "string",
        "data_inicio": "string",
        "data_fim": "string",
        **_RESPONSE,
    },
    "survey_responses": {
        "response_id": "bigint",
        "tabela": "string",
        "page_token": "string",
        **_RESPONSE,
    },
}

RAW_TABLES = {
    "raw_crop_harvest": {
        "produto": "string",
        "safra": "string",
        "uf": "string",
        "area_plantada_mil_ha": "double",
        "produtividade_kg_ha": "double",
        "producao_mil_ton": "double",
        "loaded_at": "timestamp",
    },
    "raw_weather_station": {
        "cd_estacao": "string",
        "dc_nome": "string",
        "sg_estado": "string",
        "tp_estacao": "string",
        "vl_latitude": "double",
        "vl_longitude": "double",
        "vl_altitude": "double",
        "dt_inicio_operacao": "string",
        "dt_fim_operacao": "string",
        "cd_situacao": "string",
        "fl_capital": "string",
        "cd_oscar": "string",
        "cd_distrito": "string",
        "sg_entidade": "string",
        "cd_wsi": "string",
        "loaded_at": "timestamp",
    },
    "raw_weather_measurement": {
        "cd_estacao": "string",
        "measurement_date": "string",
        "precip_mm": "double",
        "loaded_at": "timestamp",
    },
    "raw_ibge_pam": {
        "tabela": "string",
        "uf_cod": "string",
        "uf_nome": "string",
        "variavel_cod": "string",
        "variavel_nome": "string",
        "ano": "string",
        "produto_cod": "string",
        "produto_nome": "string",
        "valor": "double",
        "unidade": "string",
        "loaded_at": "timestamp",
    },
}

TABLES = LANDING_TABLES | RAW_TABLES


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def source_columns(table: str) -> list[str]:
    """Return the source columns of a raw table, i.e. all columns except ``loaded_at``."""
    return [name for name in RAW_TABLES[table] if name != "loaded_at"]


def measure_columns(table: str) -> list[str]:
    """Return the numeric columns of a raw table."""
    return [name for name, dtype in RAW_TABLES[table].items() if dtype == "double"]
