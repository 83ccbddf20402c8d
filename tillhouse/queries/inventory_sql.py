"""DuckDB reference SQL for stock windows, balances and store events."""

from tillhouse.queries.ingestion_sql import (
    DECODED_LOG,
    LANDED_TYPED_STOCK,
    LOADED_STOCK_LINES,
    LOG_PAYLOADS,
    STORE_EVENT_FIELDS,
)
from tillhouse.queries.replay_sql import (
    ORDER_CTES,
    REGIONS,
    parse_timestamp,
    parse_integer,
    normalize_region,
)

_UNIT_AGGREGATES = """coalesce(sum(quantidade) FILTER (tipo = 'entrada'), 0)::BIGINT AS entrada,
    coalesce(sum(quantidade) FILTER (tipo = 'saida'), 0)::BIGINT AS saida"""


def _windowed_cte(source_sql: str) -> str:
    """Build the ``windowed`` CTE: rows with a non-null ``event_ts``, plus window bounds and a ``closed`` flag."""
    return f"""
windowed AS (
    SELECT *, janela_inicio + INTERVAL 5 MINUTE AS janela_fim,
           janela_inicio + INTERVAL 15 MINUTE <= max(event_ts) OVER () AS closed
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS janela_inicio
          FROM ({source_sql}) WHERE event_ts IS NOT NULL))"""


_WINDOWED_FEED_CTE = _windowed_cte(
    f"SELECT *, {parse_timestamp('event_time')} AS event_ts FROM estoque_feed"
)
_WINDOWED_FILES_CTE = _windowed_cte(
    f"""SELECT * REPLACE ({parse_integer("produto_id")} AS produto_id, {parse_integer("quantidade", "INT")} AS quantidade)
        FROM ({LOADED_STOCK_LINES})"""
)
_CLOSED_WINDOWS_SELECT = f"""
SELECT janela_inicio, janela_fim, produto_id, regiao, {_UNIT_AGGREGATES}, count(*) AS eventos
FROM windowed WHERE closed GROUP BY ALL"""

CLOSED_WINDOWS = f"WITH {_WINDOWED_FEED_CTE} {_CLOSED_WINDOWS_SELECT}"

CLOSED_FILE_WINDOWS = f"WITH {_WINDOWED_FILES_CTE} {_CLOSED_WINDOWS_SELECT}"

WINDOWS_BY_RUN = f"""
WITH {_WINDOWED_FEED_CTE},
arrived AS (
    SELECT *, CASE WHEN ingest_ts < TIMESTAMPTZ '2026-06-29 00:00:00+00' THEN 1
                   WHEN ingest_ts < TIMESTAMPTZ '2026-06-30 00:00:00+00' THEN 2 ELSE 3 END AS run
    FROM windowed),
closing AS (
    SELECT *, CASE WHEN janela_fim + INTERVAL 10 MINUTE <= max(event_ts) FILTER (run <= 1) OVER () THEN 1
                   WHEN janela_fim + INTERVAL 10 MINUTE <= max(event_ts) FILTER (run <= 2) OVER () THEN 2
                   WHEN closed THEN 3 END AS execucao
    FROM arrived)
SELECT janela_inicio, janela_fim, produto_id, regiao, {_UNIT_AGGREGATES}, count(*) AS eventos, execucao
FROM closing WHERE run <= execucao GROUP BY ALL"""

REBUILT_WINDOWS = f"""
SELECT n.*, o.eventos AS eventos_antes
FROM ({CLOSED_WINDOWS}) n LEFT JOIN (FROM ({WINDOWS_BY_RUN}) WHERE execucao < 3) o
  ON n.janela_inicio = o.janela_inicio AND n.produto_id IS NOT DISTINCT FROM o.produto_id
 AND n.regiao IS NOT DISTINCT FROM o.regiao"""

LATE_EVENTS = f"""
WITH published AS ({WINDOWS_BY_RUN})
SELECT a.janela_inicio, sum(a.eventos - coalesce(p.eventos, 0))::BIGINT AS eventos,
       sum(a.entrada - coalesce(p.entrada, 0))::BIGINT AS entrada, sum(a.saida - coalesce(p.saida, 0))::BIGINT AS saida
FROM ({CLOSED_WINDOWS}) a LEFT JOIN published p
  ON (a.janela_inicio, a.produto_id, a.regiao) IS NOT DISTINCT FROM (p.janela_inicio, p.produto_id, p.regiao)
WHERE a.eventos > coalesce(p.eventos, 0)
GROUP BY a.janela_inicio"""

LATEST_WINDOWS = f"""
SELECT row_number() OVER (ORDER BY janela_inicio DESC, produto_id NULLS FIRST, regiao NULLS FIRST)::INT AS posicao,
       * EXCLUDE (eventos)
FROM ({CLOSED_WINDOWS}) QUALIFY posicao <= 20"""

RUNNING_BALANCE = f"""
WITH {_WINDOWED_FEED_CTE}
SELECT *, (sum(entrada - saida) OVER (PARTITION BY produto_id, regiao ORDER BY janela_inicio))::BIGINT AS saldo
FROM (SELECT produto_id, {normalize_region("regiao")} AS regiao, janela_inicio, {_UNIT_AGGREGATES}
      FROM windowed WHERE tipo IN ('entrada', 'saida') GROUP BY ALL)"""

OUTFLOW_VS_SALES = f"""
WITH {_WINDOWED_FEED_CTE}, {ORDER_CTES},
outflows AS (
    FROM (SELECT event_ts::DATE AS data, {normalize_region("regiao")} AS regiao, produto_id, sum(quantidade) AS units
          FROM windowed WHERE tipo = 'saida' AND produto_id IS NOT NULL GROUP BY ALL)
    WHERE regiao IN {REGIONS}),
sold AS (
    SELECT data_venda AS data, regiao, produto_id, sum(quantidade) AS units
    FROM valid_orders WHERE produto_id IS NOT NULL AND data_venda IN (SELECT data FROM outflows) GROUP BY ALL)
SELECT data, regiao, produto_id, coalesce(o.units, 0)::BIGINT AS saida, coalesce(s.units, 0)::BIGINT AS vendidas,
       saida - vendidas AS diferenca
FROM outflows o FULL JOIN sold s USING (data, regiao, produto_id)"""

SORTED_DELAYS = f"""
WITH {_WINDOWED_FEED_CTE}
SELECT date_trunc('hour', ingest_ts) AS hora,
       list_sort(list((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6)) AS delays
FROM windowed GROUP BY ALL"""

DEAD_LETTERS = f"""
FROM (SELECT kafka_partition, kafka_offset, kafka_ts,
             CASE WHEN tamanho = 0 THEN 'vazio' WHEN doc IS NULL THEN 'json_invalido'
                  WHEN evento_ts IS NULL THEN 'sem_horario'
                  WHEN evento_id IS NULL OR loja_id IS NULL OR produto_id IS NULL OR quantidade IS NULL
                    OR tipo_evento IS NULL THEN 'campo_ausente' END AS motivo, tamanho
      FROM (SELECT {STORE_EVENT_FIELDS}, doc, coalesce(octet_length(kafka_value), 0) AS tamanho FROM {LOG_PAYLOADS}))
WHERE motivo IS NOT NULL"""

DEDUPLICATED_STORE_EVENTS = f"""
SELECT evento_id, evento_ts, loja_id, produto_id, quantidade, tipo_evento, kafka_ts, kafka_partition, kafka_offset
FROM ({DECODED_LOG}) WHERE evento_id IS NOT NULL AND evento_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY evento_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1"""

CLOSED_STORE_WINDOWS = f"""
WITH {_windowed_cte(f"SELECT *, evento_ts AS event_ts FROM ({DEDUPLICATED_STORE_EVENTS})")}
SELECT janela_inicio, janela_fim, loja_id,
       coalesce(sum(quantidade) FILTER (tipo_evento = 'reposicao'), 0)::BIGINT AS reposicao,
       coalesce(sum(quantidade) FILTER (tipo_evento = 'venda'), 0)::BIGINT AS venda,
       count(*) FILTER (tipo_evento = 'contagem') AS contagens, count(*) AS eventos
FROM windowed WHERE closed GROUP BY ALL"""

STOCK_LEVELS = f"""
WITH usable AS (
    SELECT *, count(*) FILTER (tipo_evento = 'contagem') OVER (PARTITION BY loja_id, produto_id
        ORDER BY evento_ts, evento_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_counts
    FROM ({DEDUPLICATED_STORE_EVENTS})
    WHERE loja_id IS NOT NULL AND produto_id IS NOT NULL AND quantidade IS NOT NULL
      AND tipo_evento IN ('contagem', 'reposicao', 'venda'))
SELECT loja_id, produto_id,
       (sum(if(tipo_evento = 'venda', -1, 1) * quantidade::BIGINT) FILTER (later_counts = 0))::BIGINT AS nivel,
       max(evento_ts) FILTER (tipo_evento = 'contagem') AS contagem_ts, max(evento_ts) AS ultimo_ts, count(*) AS eventos
FROM usable GROUP BY ALL"""

CLEAN_STOCK_EVENTS = f"""
WITH combined AS (
    SELECT *, {parse_timestamp("event_time")} AS evento_ts, 'feed' AS origem, ingest_ts AS chegada_ts FROM estoque_feed
    UNION ALL BY NAME SELECT *, 'arquivo' AS origem, landed_ts AS chegada_ts FROM ({LANDED_TYPED_STOCK})
    UNION ALL BY NAME SELECT *, 'log' AS origem, kafka_ts AS chegada_ts FROM ({DECODED_LOG}))
FROM (SELECT evento_id, evento_ts, loja_id, produto_id, {normalize_region("regiao")} AS regiao,
             coalesce(tipo_evento, tipo) AS operacao, quantidade, origem, chegada_ts FROM combined)
WHERE evento_ts IS NOT NULL AND produto_id IS NOT NULL AND quantidade IS NOT NULL
  AND operacao IN ('entrada', 'saida', 'contagem', 'reposicao', 'venda')
QUALIFY evento_id IS NULL OR 1 = row_number() OVER (PARTITION BY evento_id
    ORDER BY chegada_ts, origem, evento_ts, loja_id NULLS FIRST, produto_id, regiao NULLS FIRST,
             operacao, quantidade)"""
