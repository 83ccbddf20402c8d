"""DuckDB SQL for the expected output tables of the maintenance jobs."""

from tillhouse.queries.replay_sql import (
    SALES_CHAIN_CTES,
    ORDER_CTES,
    WEATHER_CTES,
    divide_to_cents,
    build_sales_chain_ctes,
    sales_chain_as_of,
    loaded_before,
    build_order_ctes,
    build_weather_ctes,
)

_STORED_ORDERS = f"stored AS (WITH {build_order_ctes(loaded_before('vendas_feed', '2026-06-01'))} FROM valid_orders)"
_SALES_AFTER_WATERMARK = "(FROM vendas_feed WHERE (ingest_ts <= (SELECT max(ingest_ts) FROM stored)) IS NOT TRUE)"

APPENDED_ORDERS = f"""
WITH {_STORED_ORDERS}, {build_order_ctes(_SALES_AFTER_WATERMARK)}
SELECT *, false AS nova FROM stored
UNION ALL SELECT *, true FROM valid_orders o ANTI JOIN stored s ON o.pedido_id IS NOT DISTINCT FROM s.pedido_id"""

MERGED_ORDERS = f"""
WITH {_STORED_ORDERS}, {ORDER_CTES}
SELECT o.*, CASE WHEN s.ingest_ts IS NULL THEN 'inserida' WHEN o.ingest_ts > s.ingest_ts THEN 'atualizada'
                 ELSE 'mantida' END AS acao
FROM valid_orders o LEFT JOIN stored s ON o.pedido_id IS NOT DISTINCT FROM s.pedido_id"""

UPDATED_DAILY_KPIS = f"""
SELECT n.*, CASE WHEN o.data IS NULL THEN 'inserida'
                 WHEN (n.total_pedidos, n.receita_dia, n.venda_minima, n.venda_maxima)
                    = (o.total_pedidos, o.receita_dia, o.venda_minima, o.venda_maxima) THEN 'mantida'
                 ELSE 'atualizada' END AS acao
FROM (WITH {SALES_CHAIN_CTES} FROM daily) n LEFT JOIN {sales_chain_as_of("daily", "2026-06-26")} o
  ON n.data = o.data AND n.regiao = o.regiao"""

RELEASED_SALES = f"""
SELECT pedido_id, h.data, h.regiao, valor, w.data IS NOT NULL AS liberada, temp_media, chuva_mm, umidade_pct
FROM (WITH {build_sales_chain_ctes(weather=loaded_before("clima_feed", "2026-06-01"))} FROM held) h
LEFT JOIN (WITH {WEATHER_CTES} FROM valid_weather) w ON h.data = w.data AND h.regiao = w.regiao"""

PARTLY_REFRESHED_FACT = f"""
FROM {sales_chain_as_of("fact", "2026-06-26")} WHERE data < DATE '2026-06-23'
UNION ALL FROM (WITH {SALES_CHAIN_CTES} FROM fact) WHERE data >= DATE '2026-06-23'"""

FILE_VALIDATION_RESULTS = """
SELECT *, violacoes = 0 AS aceito, if(violacoes = 0, linhas, 0) AS gravadas
FROM (SELECT source_file, count(*) AS linhas,
             count(*) FILTER (receita IS NULL OR isnan(receita) OR receita <= 0) AS violacoes
      FROM receita_feed GROUP BY ALL)"""

EXPORT_TOTALS = f"""
WITH {ORDER_CTES}
SELECT 'vendas_' || data_venda || '.csv' AS arquivo, count(*) AS linhas, sum(quantidade)::BIGINT AS unidades,
       sum(valor)::DECIMAL(22, 2) AS receita, sum(length(concat(pedido_id, produto)))::BIGINT AS caracteres
FROM valid_orders GROUP BY ALL"""

FACT_HISTORY = f"""
WITH {build_order_ctes(key="pedido_id, ingest_ts")}, {build_weather_ctes(key="data, regiao, ingest_ts")},
orders AS (SELECT *, dense_rank() OVER (ORDER BY pedido_id) AS number FROM judged),
instants AS (
    SELECT number, ingest_ts AS valido_de FROM orders
    UNION SELECT number, w.ingest_ts FROM orders o JOIN latest_weather w ON data_venda = data AND o.regiao = w.regiao),
states AS (
    SELECT pedido_id, valido_de, CASE WHEN motivo_reprovacao = '' AND ok THEN struct_pack(
        data, cliente_id, produto_id, regiao := o.regiao, quantidade, valor, temp_media, chuva_mm) END AS state
    FROM instants i ASOF JOIN orders o ON i.number = o.number AND valido_de >= o.ingest_ts
    ASOF LEFT JOIN latest_weather w ON data_venda = data AND o.regiao = w.regiao AND valido_de >= w.ingest_ts),
periods AS (
    SELECT pedido_id, valido_de, lead(valido_de) OVER (PARTITION BY pedido_id ORDER BY valido_de) AS valido_ate, state.*
    FROM (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY pedido_id ORDER BY valido_de)))
SELECT *, {divide_to_cents("valor", "quantidade")} AS valor_unitario FROM periods WHERE data IS NOT NULL"""

CONSTRAINT_DRILL = """
WITH reports AS (
    SELECT receita IS NULL OR isnan(receita) OR receita <= 0 AS bad, (data >= DATE '2026-06-01') IS TRUE AS recent,
           ingest_ts < TIMESTAMPTZ '2026-06-01 00:00:00+00' AS old
    FROM receita_feed),
counts AS (
    SELECT count(*) FILTER (old AND bad) AS old_bad, count(*) FILTER (old AND NOT bad) AS old_good,
           count(*) FILTER (NOT old AND bad) AS new_bad, count(*) FILTER (recent AND bad) AS recent_bad,
           count(*) FILTER (NOT bad) AS good
    FROM reports)
SELECT passo, violacoes, violacoes = 0 AS aceito, passo >= 3 OR old_bad = 0 AS restrita, linhas
FROM (SELECT old_bad, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS passo,
             unnest([old_bad, 0, 0, 0, new_bad, 0, recent_bad, old_bad + new_bad]) AS violacoes,
             unnest([old_bad + old_good, old_good, old_good, old_good,
                     if(new_bad = 0, good, old_good), good, good, good]) AS linhas
      FROM counts)"""
