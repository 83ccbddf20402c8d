"""DuckDB SQL for the expected output of the sales streams after all input is processed."""

from tillhouse.queries.ingestion_sql import SALES_FILES
from tillhouse.queries.replay_sql import (
    ORDER_CTES,
    WEATHER_CTES,
    divide_to_cents,
    parse_date,
    parse_integer,
    parse_number,
    build_order_ctes,
    normalize_region,
)

_VALID_SALE_CONDITION = "valor > 0 AND cliente_id IS NOT NULL"

DECLARED_KPIS = f"""
WITH {SALES_FILES}, {build_order_ctes("landed_sales")}
SELECT data_venda, regiao, count(DISTINCT pedido_id) AS pedidos, count(DISTINCT cliente_id) AS clientes,
       sum(valor)::DECIMAL(22, 2) AS receita, {divide_to_cents("sum(valor)", "count(*)")} AS ticket_medio
FROM typed WHERE {_VALID_SALE_CONDITION} GROUP BY ALL"""

EXPECTED_LINES = f"""
SELECT *, (quantidade BETWEEN 1 AND 100) IS NOT TRUE AS aviso
FROM (SELECT pedido_id, {parse_date("data_venda")} AS data_venda, {parse_integer("cliente_id")} AS cliente_id,
             {parse_integer("produto_id")} AS produto_id, produto, {parse_integer("quantidade", "INT")} AS quantidade,
             {parse_number("valor", "DECIMAL(12, 2)")} AS valor, {normalize_region("regiao")} AS regiao, ingest_ts, source_file
      FROM vendas_feed)
WHERE {_VALID_SALE_CONDITION}"""

EXPECTATION_TOTALS = f"WITH {ORDER_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS regra, '{action}' AS acao, count(*) FILTER ({condition}) AS aprovadas,
           count(*) FILTER (({condition}) IS NOT TRUE) AS reprovadas, count(*) FILTER (({_VALID_SALE_CONDITION}) IS NOT TRUE) AS descartadas
    FROM typed"""
    for name, action, condition in (
        ("valor_positivo", "drop", "valor > 0"),
        ("cliente_informado", "drop", "cliente_id IS NOT NULL"),
        ("quantidade_razoavel", "warn", "quantidade BETWEEN 1 AND 100"),
    )
)

LIVE_TOTALS = f"""
WITH {ORDER_CTES}, {WEATHER_CTES}
SELECT data_venda, t.regiao, count(*) AS linhas, coalesce(sum(quantidade), 0)::BIGINT AS unidades,
       sum(valor)::DECIMAL(22, 2) AS receita, w.data IS NOT NULL AS clima_encontrado, temp_media, chuva_mm
FROM typed t LEFT JOIN valid_weather w ON t.data_venda = w.data AND t.regiao = w.regiao WHERE {_VALID_SALE_CONDITION} GROUP BY ALL"""

EXACT_DAILY_DISTINCTS = f"""
WITH {ORDER_CTES}
SELECT data_venda, regiao, count(*) AS linhas, sum(valor)::DECIMAL(22, 2) AS receita,
       count(DISTINCT pedido_id) AS pedidos, count(DISTINCT cliente_id) AS clientes
FROM typed WHERE {_VALID_SALE_CONDITION} GROUP BY ALL"""
