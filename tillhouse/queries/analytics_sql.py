"""DuckDB reference queries for the gold layer and its reports."""

from tillhouse.queries.replay_sql import SALES_CHAIN_CTES, VENDOR_CTES, divide_to_cents

PRODUCT_DIMENSION = f"WITH {SALES_CHAIN_CTES} FROM products"

CALENDAR_DIMENSION = f"WITH {SALES_CHAIN_CTES} FROM calendar"

REGION_DIMENSION = f"WITH {SALES_CHAIN_CTES} FROM regions"

SALES_FACT = f"WITH {SALES_CHAIN_CTES} FROM fact"

VENDOR_FACT = f"""
WITH {SALES_CHAIN_CTES}, {VENDOR_CTES}
SELECT row_number() OVER (ORDER BY data NULLS FIRST, vendor_id NULLS FIRST) AS id_venda,
       data, vendor_id, produto_id, regiao, receita, quantidade,
       (SELECT strftime(c.data, '%Y%m%d')::INT FROM calendar c WHERE c.data = v.data) AS id_tempo,
       list_position((SELECT list(regiao ORDER BY regiao) FROM regions), regiao) AS id_regiao
FROM valid_reports v"""

DAILY_KPIS = f"WITH {SALES_CHAIN_CTES} FROM daily"

PRODUCT_KPIS = f"""
WITH {SALES_CHAIN_CTES}
SELECT produto_id, count(*) AS total_pedidos, sum(quantidade)::BIGINT AS total_unidades,
       sum(valor)::DECIMAL(22, 2) AS receita_total
FROM fact GROUP BY ALL"""

DISTINCT_DAILY_KPIS = f"""
WITH {SALES_CHAIN_CTES},
totals AS (
    SELECT data, regiao, count(DISTINCT pedido_id) AS pedidos, count(DISTINCT cliente_id) AS clientes_unicos,
           sum(quantidade)::BIGINT AS itens_vendidos, sum(valor)::DECIMAL(22, 2) AS receita,
           {divide_to_cents("sum(valor)", "count(*)")} AS ticket_medio, count(*) AS n,
           sum((temp_media::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) AS temp_trillionths,
           sum((chuva_mm::VARCHAR::DECIMAL(24, 12) * 1000000000000)::HUGEINT) AS rain_trillionths
    FROM fact GROUP BY ALL)
SELECT * EXCLUDE (n, temp_trillionths, rain_trillionths),
       sign(temp_trillionths) * ((abs(temp_trillionths) // n + 50000000000) // 100000000000) / 10 AS temp_media,
       (rain_trillionths // nullif(pedidos, 0) + 5000000000) // 10000000000 / 100 AS chuva_media
FROM totals"""

CATEGORY_KPIS = f"""
WITH {SALES_CHAIN_CTES}
SELECT produto_id, produto_nome, categoria, sum(quantidade)::BIGINT AS unidades, sum(valor)::DECIMAL(22, 2) AS receita,
       {divide_to_cents("sum(valor_unitario)", "count(*)")} AS preco_medio, count(DISTINCT cliente_id) AS clientes
FROM fact JOIN products USING (produto_id) GROUP BY ALL"""

REVENUE_LINE = f"""
WITH {SALES_CHAIN_CTES}
SELECT data, regiao, receita_dia AS total, row_number() OVER (ORDER BY data DESC, regiao)::INT AS posicao FROM daily"""

MONTHLY_REVENUE = f"""
WITH {SALES_CHAIN_CTES}
SELECT *, receita::DOUBLE / (sum(receita) OVER (PARTITION BY ano_mes, macro_regiao))::DOUBLE AS participacao
FROM (SELECT ano_mes, macro_regiao, categoria, count(*) AS pedidos, count(DISTINCT cliente_id) AS clientes,
             sum(quantidade)::BIGINT AS unidades, sum(valor)::DECIMAL(22, 2) AS receita,
             coalesce(sum(valor) FILTER (fim_de_semana), 0)::DECIMAL(22, 2) AS receita_fim_de_semana
      FROM fact JOIN calendar USING (data) JOIN regions USING (regiao) JOIN products USING (produto_id) GROUP BY ALL)"""

RAIN_EFFECT = f"""
WITH {SALES_CHAIN_CTES},
described AS (SELECT *, chuva_mm > 0 AS chuvoso FROM fact JOIN products USING (produto_id)),
day_counts AS (SELECT regiao, chuvoso, count(DISTINCT data) AS dias FROM described GROUP BY ALL)
SELECT regiao, categoria, chuvoso, dias, count(*) AS pedidos, sum(valor)::DECIMAL(22, 2) AS receita,
       sum(valor)::DOUBLE / dias AS receita_por_dia
FROM described JOIN day_counts USING (regiao, chuvoso) GROUP BY regiao, categoria, chuvoso, dias"""

EXACT_CUSTOMER_REACH = f"""
WITH {SALES_CHAIN_CTES}
SELECT d.data, d.regiao, count(*) AS pedidos_30d,
       count(DISTINCT cliente_id) FILTER (f.data > d.data - 7) AS clientes_7d,
       count(DISTINCT cliente_id) AS clientes_30d
FROM daily d JOIN fact f ON f.regiao = d.regiao AND f.data BETWEEN d.data - 29 AND d.data GROUP BY ALL"""

REGION_RANKING = f"""
WITH {VENDOR_CTES}
SELECT regiao, upper(regiao) AS regiao_upper, sum(receita)::DECIMAL(20, 2) AS receita,
       row_number() OVER (ORDER BY sum(receita) DESC, regiao)::INT AS posicao
FROM valid_reports GROUP BY regiao"""
