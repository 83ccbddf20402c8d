"""Shared DuckDB SQL fragments: field parsers and CTEs for the cleaned feeds.

The queries require a UTC session and each feed registered as a view of the same name.
"""

REGIONS = "('Sudeste', 'Sul', 'Nordeste', 'Norte', 'Centro-Oeste')"
SALE_COLUMNS = """pedido_id, data_venda, cliente_id, produto_id, produto, quantidade, valor, regiao,
    ingest_ts, source_file"""
LATEST_VERSION_FIRST = """ingest_ts DESC, source_file DESC, valor DESC NULLS LAST, quantidade DESC NULLS LAST,
    data_venda DESC NULLS LAST, cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST,
    produto DESC NULLS LAST, regiao DESC NULLS LAST"""

_SPACE = r"[ \t\n\v\f\r]*"
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = r"^ *(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(Z|[+-]\d\d:[0-5]\d)? *$"


def parse_integer(expr: str, data_type: str = "BIGINT") -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{_SPACE}([+-]?[0-9]+){_SPACE}$', 1) AS {data_type})"


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_number(expr: str, data_type: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^{_SPACE}({_NUMBER}){_SPACE}$', 1) AS {data_type})"


def parse_date(expr: str) -> str:
    well_formed = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {well_formed} THEN TRY_CAST({expr} AS DATE) END"


def parse_timestamp(expr: str) -> str:
    parts = " || ".join(
        f"regexp_extract({expr}, '{_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return f"TRY_CAST({parts} AS TIMESTAMPTZ)"


def capitalize_words(expr: str) -> str:
    words = f"string_split(lower(trim({expr}, ' ')), ' ')"
    return f"array_to_string(list_transform({words}, lambda word: upper(word[1]) || word[2:]), ' ')"


def normalize_region(expr: str) -> str:
    return f"CASE WHEN lower(trim({expr}, ' ')) = 'centro-oeste' THEN 'Centro-Oeste' ELSE {capitalize_words(expr)} END"


def divide_to_cents(amount: str, divisor: str) -> str:
    """Return SQL that divides a positive amount by a count, rounding half up to cents."""
    return f"(((({amount}) * 200)::HUGEINT + {divisor}) // (2 * {divisor}) * 0.01)::DECIMAL(12, 2)"


def json_text(field: str) -> str:
    return f"json_extract_string(doc, '$.{field}')"


def json_integer(field: str, data_type: str = "BIGINT") -> str:
    json_types = "('BIGINT', 'UBIGINT')"
    return f"CASE WHEN json_type(doc, '$.{field}') IN {json_types} THEN TRY_CAST({json_text(field)} AS {data_type}) END"


def json_number(field: str) -> str:
    json_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN json_type(doc, '$.{field}') IN {json_types} THEN TRY_CAST({json_text(field)} AS DOUBLE) END"


def json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def file_lines(files: str) -> str:
    """Return a subquery of the non-blank lines in archived files, with the line number in ``place``."""
    return rf"""(
    SELECT file_name, landed_ts, file_size, place, regexp_replace(line, '\r$', '') AS line
    FROM (SELECT file_name, landed_ts, strlen(file_text) AS file_size, unnest(string_split(file_text, chr(10))) AS line,
                 generate_subscripts(string_split(file_text, chr(10)), 1) AS place FROM {files})
    WHERE NOT regexp_full_match(line, '{_SPACE}'))"""


def csv_lines(files: str) -> str:
    """Extend :func:`file_lines` with ``fields``, the list of each line's unquoted CSV values."""
    return f"""(
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(
            CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"') THEN replace(field[2:-2], '""', '"')
                 ELSE field END, '')
    ) AS fields
    FROM {file_lines(files)})"""


def json_lines(files: str) -> str:
    """Extend :func:`file_lines` with the ``doc`` column that the JSON field parsers read.

    ``doc`` holds the line if it is a JSON object, and null otherwise.
    """
    return f"(SELECT *, {json_object('line')} AS doc FROM {file_lines(files)})"


def loaded_before(feed: str, cutoff_date: str) -> str:
    return f"(FROM {feed} WHERE ingest_ts < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"


def build_order_ctes(
    source: str = "vendas_feed", today: str = "2026-06-30", key: str = "pedido_id"
) -> str:
    """Build the ``typed``, ``judged``, ``valid_orders`` and ``rejected_orders`` CTEs."""
    return f"""
typed AS (
    SELECT pedido_id, {parse_date("data_venda")} AS data_venda, {parse_integer("cliente_id")} AS cliente_id,
           {parse_integer("produto_id")} AS produto_id, trim(produto, ' ') AS produto,
           {parse_integer("quantidade", "INT")} AS quantidade, {parse_number("valor", "DECIMAL(12, 2)")} AS valor,
           {normalize_region("regiao")} AS regiao, ingest_ts, source_file
    FROM {source}),
judged AS (
    SELECT *, concat_ws('; ',
        CASE WHEN (valor > 0) IS NOT TRUE THEN 'valor_positivo' END,
        CASE WHEN (quantidade BETWEEN 1 AND 100) IS NOT TRUE THEN 'quantidade_valida' END,
        CASE WHEN cliente_id IS NULL THEN 'cliente_informado' END,
        CASE WHEN (data_venda <= DATE '{today}') IS NOT TRUE THEN 'data_nao_futura' END,
        CASE WHEN (regiao IN {REGIONS}) IS NOT TRUE THEN 'regiao_conhecida' END) AS motivo_reprovacao
    FROM typed QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_VERSION_FIRST}) = 1),
valid_orders AS (SELECT {SALE_COLUMNS} FROM judged WHERE motivo_reprovacao = ''),
rejected_orders AS (FROM judged WHERE motivo_reprovacao <> '')"""


def build_weather_ctes(source: str = "clima_feed", key: str = "data, regiao") -> str:
    """Build the ``latest_weather``, ``valid_weather`` and ``rejected_weather`` CTEs."""
    return f"""
latest_weather AS (
    SELECT * EXCLUDE (source_file),
           (temp_media IS NOT NULL AND chuva_mm >= 0 AND umidade_pct BETWEEN 0 AND 100
            AND regiao IN {REGIONS}) IS TRUE AS ok
    FROM (SELECT {parse_date("data")} AS data, {normalize_region("regiao")} AS regiao, {finite_or_null("temp_media")} AS temp_media,
                 {finite_or_null("chuva_mm")} AS chuva_mm, TRY_CAST(umidade_pct AS INT) AS umidade_pct, ingest_ts, source_file
          FROM {source})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_ts DESC, source_file DESC,
        temp_media DESC NULLS LAST, chuva_mm DESC NULLS LAST, umidade_pct DESC NULLS LAST) = 1),
valid_weather AS (SELECT * EXCLUDE (ok) FROM latest_weather WHERE ok),
rejected_weather AS (SELECT * EXCLUDE (ok), 'clima_invalido' AS motivo_reprovacao FROM latest_weather WHERE NOT ok)"""


def build_sales_chain_ctes(
    sales: str = "vendas_feed", weather: str = "clima_feed", today: str = "2026-06-30"
) -> str:
    """Build the order and weather CTEs, then ``enriched``, ``held``, ``fact``, the three dimensions and ``daily``."""
    return f"""{build_order_ctes(sales, today)}, {build_weather_ctes(weather)},
enriched AS (
    SELECT pedido_id, data, cliente_id, produto_id, produto, quantidade, valor, o.regiao,
           temp_media, chuva_mm, umidade_pct, o.ingest_ts
    FROM valid_orders o JOIN valid_weather w ON o.data_venda = w.data AND o.regiao = w.regiao),
held AS (
    SELECT pedido_id, data_venda AS data, cliente_id, produto_id, produto, quantidade, valor, regiao, ingest_ts,
           'clima_nao_encontrado' AS motivo_reprovacao
    FROM valid_orders o ANTI JOIN valid_weather w ON o.data_venda = w.data AND o.regiao = w.regiao),
fact AS (
    SELECT pedido_id, data, cliente_id, produto_id, regiao, quantidade, valor, temp_media, chuva_mm,
           {divide_to_cents("valor", "quantidade")} AS valor_unitario
    FROM enriched),
products AS (
    SELECT produto_id, produto AS produto_nome,
           CASE WHEN regexp_matches(produto, '(?i)fone|headset') THEN 'Audio'
                WHEN regexp_matches(produto, '(?i)mouse|teclado') THEN 'Perifericos'
                WHEN regexp_matches(produto, '(?i)cabo|hub|carregador') THEN 'Acessorios'
                ELSE 'Outros' END AS categoria
    FROM enriched
    QUALIFY row_number() OVER (PARTITION BY produto_id ORDER BY produto IS NULL, ingest_ts DESC, produto) = 1),
calendar AS (
    SELECT DISTINCT data, year(data)::INT AS ano, month(data)::INT AS mes, day(data)::INT AS dia,
           quarter(data)::INT AS trimestre, dayname(data) AS dia_semana, (dayofweek(data) + 1)::INT AS num_dia_semana,
           isodow(data) >= 6 AS fim_de_semana, strftime(data, '%Y-%m') AS ano_mes
    FROM enriched),
regions AS (
    SELECT DISTINCT regiao,
           CASE WHEN regiao IN ('Sudeste', 'Sul') THEN 'Sul-Sudeste' ELSE 'Norte-Nordeste-Centro' END AS macro_regiao
    FROM enriched),
daily AS (
    SELECT data, regiao, count(*) AS total_pedidos, sum(valor)::DECIMAL(22, 2) AS receita_dia,
           sum(valor)::DOUBLE / count(*) AS ticket_medio, min(valor) AS venda_minima, max(valor) AS venda_maxima
    FROM fact GROUP BY ALL)"""


def sales_chain_as_of(cte_name: str, cutoff_date: str) -> str:
    """Return a subquery for one sales pipeline CTE, using only rows ingested before ``cutoff_date``."""
    feeds = loaded_before("vendas_feed", cutoff_date), loaded_before(
        "clima_feed", cutoff_date
    )
    return f"(WITH {build_sales_chain_ctes(*feeds)} FROM {cte_name})"


def build_vendor_ctes(source: str = "receita_feed") -> str:
    """Build the ``latest_reports`` and ``valid_reports`` CTEs."""
    return f"""
latest_reports AS (
    FROM (SELECT vendor_id, data, {normalize_region("regiao")} AS regiao, TRY_CAST(receita::VARCHAR AS DECIMAL(10, 2)) AS receita,
                 produto_id, quantidade, ingest_ts, source_file FROM {source})
    QUALIFY row_number() OVER (PARTITION BY vendor_id, data ORDER BY ingest_ts DESC, source_file DESC,
        receita DESC NULLS LAST, regiao DESC NULLS LAST, produto_id DESC NULLS LAST, quantidade DESC NULLS LAST) = 1),
valid_reports AS (FROM latest_reports WHERE receita > 0 AND regiao IS NOT NULL)"""


ORDER_CTES = build_order_ctes()
WEATHER_CTES = build_weather_ctes()
SALES_CHAIN_CTES = build_sales_chain_ctes()
VENDOR_CTES = build_vendor_ctes()
