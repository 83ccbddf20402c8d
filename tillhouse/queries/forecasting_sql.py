"""DuckDB reference SQL for demand features and baseline errors. Models are tested on holdout accuracy."""

from tillhouse.queries.replay_sql import SALES_CHAIN_CTES, ORDER_CTES

REVENUE_FEATURES = f"""
WITH {SALES_CHAIN_CTES}
SELECT data, regiao, receita_dia, total_pedidos, ticket_medio, num_dia_semana, fim_de_semana, mes,
       week_before[7] AS receita_d1, week_before[1] AS receita_d7, list_sum(week_before)::DOUBLE / 7 AS media_movel_7
FROM (SELECT *, list(receita_dia) OVER (PARTITION BY regiao ORDER BY data ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
                AS week_before
      FROM daily JOIN calendar USING (data))
WHERE len(week_before) = 7"""

TRAINING_MATRIX = f"""
SELECT *, (regiao = 'Nordeste')::INT AS regiao_nordeste, (regiao = 'Norte')::INT AS regiao_norte,
       (regiao = 'Sudeste')::INT AS regiao_sudeste, (regiao = 'Sul')::INT AS regiao_sul,
       if(data <= max(data) OVER () - 2, 'treino', 'teste') AS conjunto
FROM ({REVENUE_FEATURES})"""

BASELINE_ERRORS = f"""
SELECT regiao, metodo, count(*) AS dias, avg(abs(guess - actual)) AS mae, avg(abs(guess - actual) / actual) AS mape
FROM (SELECT regiao, receita_dia::DOUBLE AS actual, unnest(['receita_d1', 'receita_d7', 'media_movel_7']) AS metodo,
             unnest([receita_d1::DOUBLE, receita_d7::DOUBLE, media_movel_7]) AS guess
      FROM ({REVENUE_FEATURES}))
GROUP BY ALL"""

PRODUCT_FEATURES = f"""
WITH {ORDER_CTES},
sold AS (
    SELECT produto_id, data_venda AS data, sum(quantidade)::BIGINT AS units
    FROM valid_orders WHERE produto_id IS NOT NULL GROUP BY ALL),
product_days AS (
    SELECT produto_id, first_day, first_day + unnest(range((SELECT max(data) FROM sold) - first_day + 1))::INT AS data
    FROM (SELECT produto_id, min(data) AS first_day FROM sold GROUP BY ALL)),
series AS (SELECT *, coalesce(units, 0) AS unidades FROM product_days LEFT JOIN sold USING (produto_id, data))
SELECT produto_id, data, unidades, lag(unidades, 1) OVER by_day AS unidades_d1,
       lag(unidades, 7) OVER by_day AS unidades_d7,
       sum(unidades) OVER (by_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) / 7 AS media_movel_7,
       (dayofweek(data) + 1)::INT AS num_dia_semana, month(data)::INT AS mes
FROM series WINDOW by_day AS (PARTITION BY produto_id ORDER BY data) QUALIFY data >= first_day + 7"""
