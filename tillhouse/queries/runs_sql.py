"""DuckDB SQL for the expected results of the daily jobs."""

from tillhouse.queries.ingestion_sql import (
    LANDED_VENDOR_REPORTS,
    LANDED_WEATHER,
    SALES_FILES,
)
from tillhouse.queries.replay_sql import build_sales_chain_ctes, build_vendor_ctes

_DAILY_JOB_CTES = f"""{SALES_FILES},
bronze_sales AS (FROM vendas_feed UNION ALL BY NAME FROM landed_sales),
bronze_weather AS (FROM clima_feed UNION ALL BY NAME FROM {LANDED_WEATHER}),
{build_sales_chain_ctes("bronze_sales", "bronze_weather", today="2026-07-14")}"""

DAILY_JOB_KPIS = f"WITH {_DAILY_JOB_CTES} FROM daily"

RESUMED_TASKS = f"""
WITH {_DAILY_JOB_CTES}
SELECT 'bronze_vendas' AS tarefa, 'ok' AS primeiro_estado, 1 AS tentativa, count(*) AS linhas FROM bronze_sales
UNION ALL SELECT 'bronze_clima', 'ok', 1, count(*) FROM bronze_weather
UNION ALL SELECT 'silver_vendas', 'ok', 1, count(*) FROM valid_orders
UNION ALL SELECT 'silver_clima', 'ok', 1, count(*) FROM valid_weather
UNION ALL SELECT 'silver_vendas_clima', 'falhou', 2, count(*) FROM enriched
UNION ALL SELECT 'gold_fato', 'pendente', 2, count(*) FROM fact
UNION ALL SELECT 'gold_kpis', 'pendente', 2, count(*) FROM daily"""

HEALTH_AFTER_DAILY_JOB = f"""
WITH {_DAILY_JOB_CTES},
findings AS (
    SELECT 'kpis_em_dia' AS verificacao, 1 AS examinados,
           (max(data) IS DISTINCT FROM DATE '2026-07-14')::BIGINT AS falhas FROM daily
    UNION ALL SELECT 'kpis_conferem', count(*), 0 FROM daily
    UNION ALL SELECT 'pedidos_unicos', count(*), count(pedido_id) - count(DISTINCT pedido_id) FROM fact
    UNION ALL SELECT 'pedidos_preservados', count(DISTINCT (data_venda, regiao)), 0 FROM valid_orders
    UNION ALL SELECT 'dim_produto_completa', count(*), 0 FROM products
    UNION ALL SELECT 'dim_tempo_completa', count(*), 0 FROM calendar
    UNION ALL SELECT 'dim_regiao_completa', count(*), 0 FROM regions)
SELECT *, if(falhas = 0, 'OK', 'FALHOU') AS status FROM findings"""

VENDOR_JOB_KPIS = f"""
WITH {build_vendor_ctes(f"(FROM receita_feed UNION ALL BY NAME FROM {LANDED_VENDOR_REPORTS})")}
SELECT data, regiao, count(*) AS total_pedidos, sum(receita)::DECIMAL(20, 2) AS receita_dia,
       sum(receita)::DOUBLE / count(*) AS ticket_medio, min(receita) AS venda_minima, max(receita) AS venda_maxima
FROM valid_reports GROUP BY ALL"""

_FIRST_WEEK_FILTER = "WHERE ingest_ts < TIMESTAMPTZ '2026-07-08 00:00:00+00'"
_FIRST_WEEK_CTES = build_sales_chain_ctes(
    f"(FROM vendas_feed UNION ALL BY NAME FROM landed_sales {_FIRST_WEEK_FILTER})",
    f"(FROM clima_feed UNION ALL BY NAME FROM {LANDED_WEATHER} {_FIRST_WEEK_FILTER})",
    today="2026-07-07",
)

STALE_DAYS = f"""
WITH {_DAILY_JOB_CTES},
sides AS (
    SELECT *, true AS published FROM (WITH {build_sales_chain_ctes()} FROM fact) WHERE data < DATE '2026-06-30'
    UNION ALL SELECT *, true FROM (WITH {_FIRST_WEEK_CTES} FROM fact)
              WHERE data BETWEEN DATE '2026-06-30' AND DATE '2026-07-06'
    UNION ALL SELECT *, true FROM fact WHERE data >= DATE '2026-07-07'
    UNION ALL SELECT *, false FROM fact)
SELECT data, regiao, count(*) FILTER (published) AS total_pedidos,
       coalesce(sum(valor) FILTER (published), 0)::DECIMAL(22, 2) AS receita_dia,
       count(*) FILTER (NOT published) AS pedidos_silver,
       coalesce(sum(valor) FILTER (NOT published), 0)::DECIMAL(22, 2) AS receita_silver,
       total_pedidos <> pedidos_silver OR receita_dia <> receita_silver AS defasado
FROM sides GROUP BY data, regiao"""
