"""DuckDB SQL equivalents of the operational checks."""

from tillhouse.queries.analytics_sql import SALES_FACT, VENDOR_FACT
from tillhouse.queries.replay_sql import (
    SALES_CHAIN_CTES,
    ORDER_CTES,
    REGIONS,
    capitalize_words,
    sales_chain_as_of,
    normalize_region,
)

LOAD_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS tabela, coalesce(sum(n), 0)::BIGINT AS linhas, count(*) AS arquivos,
           min(earliest) AS primeira_ingestao, max(latest) AS ultima_ingestao
    FROM (SELECT count(*) AS n, min(ingest_ts) AS earliest, max(ingest_ts) AS latest
          FROM {feed} GROUP BY source_file)"""
    for feed in ("vendas_feed", "clima_feed", "estoque_feed", "receita_feed")
)

LAYER_ROW_COUNTS = f"""
WITH {SALES_CHAIN_CTES}
SELECT 'landing' AS camada, 'vendas_files' AS tabela, count(*) AS linhas FROM vendas_files
UNION ALL SELECT 'landing', 'clima_files', count(*) FROM clima_files
UNION ALL SELECT 'bronze', 'vendas_feed', count(*) FROM vendas_feed
UNION ALL SELECT 'bronze', 'clima_feed', count(*) FROM clima_feed
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM valid_orders
UNION ALL SELECT 'silver', 'silver_weather', count(*) FROM valid_weather
UNION ALL SELECT 'silver', 'silver_sales_weather', count(*) FROM enriched
UNION ALL SELECT 'silver', 'quarantine_unified', count(*)
          FROM (FROM rejected_orders UNION ALL BY NAME FROM rejected_weather UNION ALL BY NAME FROM held)
UNION ALL SELECT 'gold', 'gold_dim_product', count(*) FROM products
UNION ALL SELECT 'gold', 'gold_dim_calendar', count(*) FROM calendar
UNION ALL SELECT 'gold', 'gold_dim_region', count(*) FROM regions
UNION ALL SELECT 'gold', 'gold_fact_sales', count(*) FROM fact
UNION ALL SELECT 'gold', 'gold_kpi_daily', count(*) FROM daily
UNION ALL SELECT 'gold', 'gold_kpi_product', count(*) FROM (SELECT DISTINCT produto_id FROM fact)"""

REGION_SPELLINGS = f"""
SELECT sent AS regiao_bruta, {capitalize_words("sent")} AS capitalizada, {normalize_region("sent")} AS regiao,
       ({normalize_region("sent")} IN {REGIONS}) IS TRUE AS conhecida, linhas
FROM (SELECT regiao AS sent, count(*) AS linhas FROM vendas_feed GROUP BY ALL)"""

UNREADABLE_VALUES = f"WITH {ORDER_CTES} " + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS campo, count(*) AS linhas, count(*) - count({column}) AS ausentes,
           count({column}) - (SELECT count({column}) FROM typed) AS ilegiveis
    FROM vendas_feed"""
    for column in ("data_venda", "cliente_id", "produto_id", "quantidade", "valor")
)

REASON_RANKING = f"""
WITH {ORDER_CTES}
SELECT motivo_reprovacao, count(*) AS linhas,
       row_number() OVER (ORDER BY count(*) DESC, motivo_reprovacao)::INT AS posicao
FROM rejected_orders GROUP BY motivo_reprovacao"""

KPI_FRESHNESS = f"""
WITH {SALES_CHAIN_CTES}
SELECT hoje, if(ultima_execucao = hoje, 'OK', 'FALHOU') AS status, ultima_execucao
FROM (SELECT unnest([DATE '2026-06-30', DATE '2026-07-01']) AS hoje,
             (SELECT max(data) FROM daily) AS ultima_execucao)"""

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS tabela, '{key}' AS chave, count(*) AS linhas, count(*) - count({key}) AS nulos,
           count(DISTINCT {key}) AS unicos, count({key}) - count(DISTINCT {key}) AS excedentes,
           count({key}) = count(DISTINCT {key}) AS sem_duplicatas
    FROM ({query})"""
    for name, key, query in (
        ("vendas_feed", "pedido_id", "FROM vendas_feed"),
        ("gold_fact_sales", "pedido_id", SALES_FACT),
        ("gold_fact_vendor", "id_venda", VENDOR_FACT),
    )
)

FACT_FAN_OUT = f"""
WITH {SALES_CHAIN_CTES}
SELECT regiao, count(*) AS linhas, (SELECT count(*) FROM valid_orders o WHERE o.regiao = f.regiao) AS linhas_silver,
       row_number() OVER (ORDER BY count(*) DESC, regiao)::INT AS posicao
FROM fact f GROUP BY regiao HAVING count(*) > 1000"""

KPI_RECONCILIATION = f"""
WITH pairs AS (
    SELECT data, regiao, coalesce(k.total_pedidos, 0) AS pedidos_kpi, coalesce(f.total_pedidos, 0) AS pedidos_fato,
           coalesce(k.receita_dia, 0) AS receita_kpi, coalesce(f.receita_dia, 0) AS receita_fato
    FROM {sales_chain_as_of("daily", "2026-06-26")} k FULL JOIN (WITH {SALES_CHAIN_CTES} FROM daily) f USING (data, regiao))
SELECT *, (receita_fato - receita_kpi)::DECIMAL(22, 2) AS diferenca,
       pedidos_kpi = pedidos_fato AND receita_kpi = receita_fato AS confere
FROM pairs"""

FILE_OUTCOMES = f"""
WITH {SALES_CHAIN_CTES},
outcomes AS (
    SELECT source_file, count(*) AS kept, count(*) FILTER (motivo_reprovacao <> '') AS rejected,
           count(*) FILTER (motivo_reprovacao = '' AND w.data IS NULL) AS waiting,
           count(*) FILTER (motivo_reprovacao = '' AND w.data IS NOT NULL) AS published,
           sum(valor) FILTER (motivo_reprovacao = '' AND w.data IS NOT NULL) AS revenue
    FROM judged j LEFT JOIN valid_weather w ON j.data_venda = w.data AND j.regiao = w.regiao GROUP BY ALL)
SELECT source_file, linhas, linhas - coalesce(kept, 0) AS substituidas, coalesce(rejected, 0) AS reprovadas,
       coalesce(waiting, 0) AS sem_clima, coalesce(published, 0) AS publicadas,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS receita_publicada
FROM (SELECT source_file, count(*) AS linhas FROM vendas_feed GROUP BY ALL) LEFT JOIN outcomes USING (source_file)"""

WEATHER_GAPS = f"""
WITH {SALES_CHAIN_CTES}
SELECT data, regiao, coalesce(w.motivo_reprovacao, 'clima_ausente') AS causa, count(*) AS pedidos,
       sum(valor)::DECIMAL(22, 2) AS receita_retida
FROM held LEFT JOIN rejected_weather w USING (data, regiao) GROUP BY ALL"""
