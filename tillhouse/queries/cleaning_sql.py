"""DuckDB reference queries for the silver layer and the quarantine."""

from tillhouse.queries.replay_sql import (
    SALES_CHAIN_CTES,
    ORDER_CTES,
    REGIONS,
    SALE_COLUMNS,
    VENDOR_CTES,
    WEATHER_CTES,
    parse_date,
    finite_or_null,
    parse_integer,
    parse_number,
)

TYPED_SALES = f"WITH {ORDER_CTES} FROM typed"

ORDER_HISTORY = f"""
WITH {ORDER_CTES},
counts AS (
    SELECT pedido_id AS id, count(*) AS entregas,
           count(DISTINCT (valor, quantidade, data_venda, cliente_id, produto_id, produto, regiao)) AS versoes
    FROM typed GROUP BY ALL)
SELECT {SALE_COLUMNS}, entregas, versoes FROM judged JOIN counts ON pedido_id IS NOT DISTINCT FROM id"""

VALID_ORDERS = f"WITH {ORDER_CTES} FROM valid_orders"

VALID_LINES = f"""
FROM (SELECT pedido_id, {parse_date("data_venda")} AS data_venda, {parse_integer("cliente_id")} AS cliente_id, produto_id, produto,
             {parse_integer("quantidade", "INT")} AS quantidade, {finite_or_null(parse_number("valor", "DOUBLE"))} AS valor,
             regiao, ingest_ts, source_file
      FROM vendas_feed)
WHERE valor > 0 AND quantidade BETWEEN 1 AND 100 AND cliente_id IS NOT NULL
  AND data_venda <= DATE '2026-06-30' AND regiao IN {REGIONS}"""

VALID_WEATHER = f"WITH {WEATHER_CTES} FROM valid_weather"

ENRICHED_SALES = f"WITH {SALES_CHAIN_CTES} FROM enriched"

VALID_VENDOR_REPORTS = f"WITH {VENDOR_CTES} FROM valid_reports"

REJECTED_ORDERS = f"WITH {ORDER_CTES} FROM rejected_orders"

REJECTED_WEATHER = f"WITH {WEATHER_CTES} FROM rejected_weather"

SALES_WITHOUT_WEATHER = f"WITH {SALES_CHAIN_CTES} FROM held"

REJECTED_VENDOR_REPORTS = f"""
WITH {VENDOR_CTES}
SELECT *, CASE WHEN receita <= 0 THEN 'receita_negativa_ou_zero' WHEN regiao IS NULL THEN 'regiao_vazia'
               ELSE 'motivo_desconhecido' END AS motivo_reprovacao
FROM (FROM latest_reports EXCEPT FROM valid_reports)"""

ALL_QUARANTINED_ROWS = f"""
WITH {SALES_CHAIN_CTES}
SELECT entidade, pedido_id, data, regiao, cliente_id, produto_id, produto, quantidade, valor,
       temp_media, chuva_mm, umidade_pct, ingest_ts, motivo_reprovacao
FROM (SELECT 'vendas' AS entidade, data_venda AS data, * FROM rejected_orders
      UNION ALL BY NAME SELECT 'clima' AS entidade, * FROM rejected_weather
      UNION ALL BY NAME SELECT 'vendas_clima' AS entidade, * FROM held)"""

FLAGGED_VENDOR_REPORTS = f"""
WITH {VENDOR_CTES} SELECT *, if(receita > 0 AND regiao IS NOT NULL, 1, 0) AS validado FROM latest_reports"""
