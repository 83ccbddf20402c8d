"""DuckDB reference queries for the discrepancies in a lakehouse extract."""

ORDER_DISCREPANCIES = """
WITH counts AS (
    SELECT pedido_id, coalesce(b, 0) AS no_bronze, coalesce(q, 0) AS na_quarentena, coalesce(f, 0) AS no_fato
    FROM (SELECT pedido_id, count(*) AS b FROM vendas_stored GROUP BY ALL)
    FULL JOIN (SELECT pedido_id, count(*) AS q FROM quarentena_stored GROUP BY ALL) USING (pedido_id)
    FULL JOIN (SELECT pedido_id, count(*) AS f FROM fato_stored GROUP BY ALL) USING (pedido_id))
SELECT *, CASE WHEN no_bronze = 0 THEN 'sem_origem' WHEN na_quarentena + no_fato = 0 THEN 'perdido'
               WHEN na_quarentena = 0 THEN 'duplicado_no_fato' WHEN no_fato = 0 THEN 'duplicado_na_quarentena'
               ELSE 'publicado_e_reprovado' END AS falha
FROM counts WHERE pedido_id IS NOT NULL AND (no_bronze = 0 OR na_quarentena + no_fato <> 1)"""


def _kpi_discrepancies_sql(table: str, keys: str, revenue: str) -> str:
    return f"""
SELECT '{table}' AS tabela, unnest(coalesce(k.key, f.key)),
       CASE WHEN k.orders IS NULL THEN 'ausente' WHEN f.orders IS NULL THEN 'sem_vendas' ELSE 'divergente' END AS falha,
       (coalesce(f.orders, 0) - coalesce(k.orders, 0))::BIGINT AS pedidos_a_mais,
       (coalesce(f.revenue, 0) - coalesce(k.revenue, 0))::DECIMAL(22, 2) AS receita_a_mais
FROM (SELECT struct_pack({keys}) AS key, coalesce(sum(total_pedidos), 0) AS orders, sum({revenue}) AS revenue
      FROM {table}_stored GROUP BY ALL) k
FULL JOIN (SELECT struct_pack({keys}) AS key, count(*) AS orders, sum(valor) AS revenue FROM fato_stored GROUP BY ALL) f
  ON k.key IS NOT DISTINCT FROM f.key
WHERE pedidos_a_mais <> 0 OR receita_a_mais <> 0"""


KPI_DISCREPANCIES = f"""
SELECT tabela, data, regiao, produto_id, falha, pedidos_a_mais, receita_a_mais
FROM ({_kpi_discrepancies_sql("kpi_diario", "data, regiao", "receita_dia")}
      UNION ALL BY NAME {_kpi_discrepancies_sql("kpi_produto", "produto_id", "receita_total")})"""

DIMENSION_DISCREPANCIES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dimensao, coalesce(d.key, f.key)::VARCHAR AS chave, coalesce(d.n, 0) AS linhas,
           coalesce(f.n, 0) AS vendas,
           CASE linhas WHEN 0 THEN 'ausente' WHEN 1 THEN 'sem_vendas' ELSE 'duplicada' END AS falha
    FROM (SELECT {key} AS key, count(*) AS n FROM {source} GROUP BY ALL) d
    FULL JOIN (SELECT {key} AS key, count(*) AS n FROM fato_stored GROUP BY ALL) f ON d.key IS NOT DISTINCT FROM f.key
    WHERE linhas <> 1 OR vendas = 0"""
    for name, key, source in (
        ("dim_produto", "produto_id", "dim_produto_stored"),
        ("dim_tempo", "data", "dimensoes_stored WHERE dimensao = 'dim_tempo'"),
        ("dim_regiao", "regiao", "dimensoes_stored WHERE dimensao = 'dim_regiao'"),
    )
)
