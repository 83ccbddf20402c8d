"""DuckDB reference SQL for the output of the bronze loaders."""

from tillhouse.queries.replay_sql import (
    csv_lines,
    parse_date,
    finite_or_null,
    parse_timestamp,
    parse_integer,
    json_integer,
    json_lines,
    json_number,
    json_object,
    json_text,
    parse_number,
)

_SALE_FIELDS = "pedido_id data_venda cliente_id produto_id produto quantidade valor regiao canal cupom".split()

SALES_FILES = f"""
sales_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY place) AS nth FROM {csv_lines("vendas_files")}),
headers AS (
    SELECT file_name, landed_ts, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
    FROM sales_lines WHERE nth = 1),
sales_records AS (SELECT l.*, names FROM sales_lines l JOIN headers USING (file_name) WHERE nth > 1),
landed_sales AS (
    SELECT {", ".join(f"fields[list_position(names, '{name}')] AS {name}" for name in _SALE_FIELDS)},
           file_name AS source_file, file_size, landed_ts AS ingest_ts
    FROM sales_records)"""

LANDED_WEATHER = f"""(
    SELECT {json_text("data")} AS data, {json_text("regiao")} AS regiao, {json_number("temp_media")} AS temp_media,
           {json_number("chuva_mm")} AS chuva_mm, {json_integer("umidade_pct")} AS umidade_pct,
           file_name AS source_file, landed_ts AS ingest_ts
    FROM {json_lines("clima_files")})"""

LANDED_VENDOR_REPORTS = f"""(
    SELECT {parse_integer("fields[1]")} AS vendor_id, {parse_date("fields[2]")} AS data, fields[3] AS regiao,
           {finite_or_null(parse_number("fields[4]", "DOUBLE"))} AS receita,
           file_name AS source_file, file_size, landed_ts AS ingest_ts
    FROM {csv_lines("receita_files")})"""

LOG_PAYLOADS = f"""(
    SELECT *, {json_object("payload")} AS doc FROM (SELECT *, try(decode(kafka_value)) AS payload FROM estoque_log))"""

STORE_EVENT_FIELDS = f"""
    {json_text("evento_id")} AS evento_id, {json_text("timestamp")} AS event_time, {json_text("loja_id")} AS loja_id,
    {json_integer("produto_id")} AS produto_id, {json_integer("quantidade", "INT")} AS quantidade,
    {json_text("tipo_evento")} AS tipo_evento, kafka_ts, kafka_partition, kafka_offset,
    {parse_timestamp(json_text("timestamp"))} AS evento_ts"""

BRONZE_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tabela, column_name AS coluna, column_index::INT AS posicao,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS tipo,
           'bronze' AS qualidade, (SELECT count(*) FROM {table}_feed) AS linhas
    FROM duckdb_columns() WHERE table_name = '{table}_feed'"""
    for table in ("vendas", "clima", "estoque")
)

LOADED_SALES = f"WITH {SALES_FILES} SELECT * EXCLUDE (ingest_ts) FROM landed_sales"

RELOADED_SALES_FILES = f"""
WITH {SALES_FILES}
SELECT f.file_name AS source_file,
       count(r.line) FILTER (f.landed_ts < TIMESTAMPTZ '2026-07-08 00:00:00+00') AS linhas_antes,
       count(r.line) AS linhas_depois
FROM vendas_files f LEFT JOIN sales_records r USING (file_name) GROUP BY ALL"""

SALES_COLUMN_HISTORY = f"""
WITH {SALES_FILES},
seen AS (
    SELECT coluna, count(*) AS arquivos,
           min(CASE WHEN landed_ts < TIMESTAMPTZ '2026-07-06 00:00:00+00' THEN 1
                    WHEN landed_ts < TIMESTAMPTZ '2026-07-11 00:00:00+00' THEN 2 ELSE 3 END) AS primeira_carga
    FROM (SELECT landed_ts, unnest(list_distinct(names)) AS coluna FROM headers) WHERE coluna <> '' GROUP BY ALL),
filled AS (
    SELECT coluna, count(fields[list_position(names, coluna)]) AS n
    FROM (SELECT *, unnest(list_distinct(names)) AS coluna FROM sales_records) GROUP BY ALL)
SELECT coluna, primeira_carga, arquivos, coalesce(n, 0) AS preenchidas,
       (SELECT count(*) FROM sales_records) - coalesce(n, 0) AS nulas
FROM seen LEFT JOIN filled USING (coluna)"""

LOADED_WEATHER = f"SELECT * EXCLUDE (ingest_ts) FROM {LANDED_WEATHER}"

LOADED_VENDOR_REPORTS = f"SELECT * EXCLUDE (ingest_ts) FROM {LANDED_VENDOR_REPORTS}"

LOADED_STOCK_LINES = f"""
SELECT {json_text("evento_id")} AS evento_id, {json_text("timestamp")} AS event_time, {json_text("loja_id")} AS loja_id,
       {json_text("produto_id")} AS produto_id, {json_text("regiao")} AS regiao,
       {json_text("quantidade")} AS quantidade,
       {json_text("tipo")} AS tipo, {json_text("tipo_evento")} AS tipo_evento, {json_text("lote")} AS lote,
       {parse_timestamp(json_text("timestamp"))} AS event_ts, file_name AS source_file
FROM {json_lines("estoque_files")}"""

LANDED_TYPED_STOCK = f"""
SELECT {json_text("evento_id")} AS evento_id, {json_text("timestamp")} AS event_time, {json_text("loja_id")} AS loja_id,
       {json_integer("produto_id")} AS produto_id, {json_text("regiao")} AS regiao,
       {json_integer("quantidade")} AS quantidade, {json_text("tipo")} AS tipo,
       {json_text("tipo_evento")} AS tipo_evento, {parse_timestamp(json_text("timestamp"))} AS evento_ts, landed_ts
FROM {json_lines("estoque_files")}"""

LOADED_TYPED_STOCK = f"SELECT * EXCLUDE (landed_ts) FROM ({LANDED_TYPED_STOCK})"

STOCK_FIELD_PROFILE = f"""
WITH field_values AS (
    SELECT file_name, entry.key AS campo, json_type(entry.value) AS kind, entry.value::VARCHAR AS text
    FROM {json_lines("estoque_files")}, json_each(doc) AS entry)
SELECT campo,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT') AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS tipo,
       count(*) AS linhas, count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numeros,
       count(DISTINCT file_name) AS arquivos
FROM field_values WHERE kind <> 'NULL' GROUP BY campo"""

DECODED_LOG = f"SELECT {STORE_EVENT_FIELDS} FROM {LOG_PAYLOADS}"

LOG_TAIL = f"""
SELECT kafka_partition, kafka_offset, {json_text("produto")} AS produto,
       {json_integer("quantidade", "INT")} AS quantidade, {json_text("timestamp")} AS event_time
FROM {LOG_PAYLOADS}
QUALIFY (kafka_offset <= max(kafka_offset) FILTER (kafka_ts < TIMESTAMPTZ '2026-06-30 00:00:00+00')
                         OVER (PARTITION BY kafka_partition)) IS NOT TRUE"""

EVOLVED_COLUMNS = " UNION ALL ".join(
    f"""(
WITH lines AS MATERIALIZED {json_lines(f"{table}_files")},
starting AS (
    SELECT replace(column_name, 'event_time', 'timestamp') AS coluna,
           list_position(['INTEGER', 'BIGINT', 'DOUBLE', 'VARCHAR'], data_type) AS first_width
    FROM duckdb_columns() WHERE table_name = '{table}_feed' AND column_name NOT IN ('ingest_ts', 'source_file')),
cells AS (
    SELECT replace(name, 'event_time', 'timestamp') AS coluna, value AS text, 1 AS width
    FROM (UNPIVOT (SELECT COLUMNS(* EXCLUDE (ingest_ts, source_file))::VARCHAR FROM {table}_feed) ON COLUMNS(*))
    UNION ALL
    SELECT entry.key, entry.value::VARCHAR AS text,
           CASE WHEN json_type(entry.value) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 4
                WHEN json_type(entry.value) = 'DOUBLE' OR TRY_CAST(text AS BIGINT) IS NULL THEN 3 ELSE 2 END
    FROM lines, json_each(doc) AS entry WHERE json_type(entry.value) <> 'NULL'),
fitting AS (FROM cells WHERE width < 4 OR coluna NOT IN (SELECT coluna FROM starting WHERE first_width < 4))
SELECT '{table}' AS tabela, coluna, ['int', 'bigint', 'double', 'string'][first_width] AS tipo_inicial,
       ['int', 'bigint', 'double', 'string'][greatest(first_width, max(width))] AS tipo, count(text) AS preenchidas,
       (SELECT count(*) FROM lines) + (SELECT count(*) FROM {table}_feed) - count(text) AS nulas,
       CASE WHEN tipo <> 'string' THEN fsum({finite_or_null("TRY_CAST(text AS DOUBLE)")}) END AS soma
FROM starting FULL JOIN fitting USING (coluna) GROUP BY coluna, first_width)"""
    for table in ("clima", "estoque")
)
