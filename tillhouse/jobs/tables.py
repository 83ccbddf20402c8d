"""Table definitions for the retail lakehouse."""

from tillhouse.storage.catalog import TableSpec

FILE_ARRIVALS = TableSpec(
    "landing",
    "chegadas",
    "When each file that was taken over from an archive first arrived",
)

RAW_SALES = TableSpec(
    "bronze", "vendas", "Sales lines as delivered, all fields as text", managed=True
)
SALES_HEADERS = TableSpec(
    "bronze", "vendas_cabecalhos", "The header names of each loaded sales file"
)
RAW_WEATHER = TableSpec("bronze", "clima", "Weather reports as delivered", managed=True)
RAW_VENDOR_REPORTS = TableSpec(
    "bronze", "receita", "Vendor revenue reports as delivered", managed=True
)
RAW_STOCK = TableSpec(
    "bronze",
    "estoque",
    "Stock movements and store events of the stock feed",
    managed=True,
)
STOCK_LINES = TableSpec(
    "bronze", "estoque_linhas", "Lines of stock files, every field as text"
)
STOCK_FIELDS = TableSpec(
    "bronze",
    "estoque_campos",
    "The fields found in stock files, with their merged types",
)
TYPED_STOCK = TableSpec(
    "bronze", "estoque_eventos", "Lines of stock files with typed fields"
)
EVOLVING_WEATHER = TableSpec(
    "bronze",
    "clima_evolutivo",
    "Weather reports in columns that follow the files' types",
)
EVOLVING_STOCK = TableSpec(
    "bronze",
    "estoque_evolutivo",
    "Stock events in columns that follow the files' types",
)
STOCK_WINDOWS = TableSpec(
    "bronze", "estoque_por_janela", "Closed five-minute totals of the stock feed"
)
STOCK_LINE_WINDOWS = TableSpec(
    "bronze",
    "estoque_linhas_por_janela",
    "Closed five-minute totals of the stock files",
)
LOG_RECORDS = TableSpec(
    "bronze",
    "estoque_log",
    "Decoded records of the stock log with their broker positions",
)
LOG_TAIL = TableSpec(
    "bronze",
    "estoque_log_recente",
    "Short payloads of the stock log since it was first followed",
)
LOG_TAIL_START = TableSpec(
    "bronze", "estoque_log_inicio", "Where the backlog of each log partition ended"
)

SALES = TableSpec("silver", "vendas", "The latest version of each valid order")
SALES_LINES = TableSpec(
    "silver", "vendas_linhas", "Valid sales lines as sent, repeats included"
)
WEATHER = TableSpec(
    "silver", "clima", "The latest valid weather report per day and region"
)
ENRICHED_SALES = TableSpec(
    "silver",
    "vendas_enriquecidas",
    "Valid orders with the weather of their day and region",
)
CHANGED_DAYS = TableSpec(
    "silver",
    "dias_alterados",
    "A log of the days whose clean sales or weather have changed",
)
VENDOR_REPORTS = TableSpec(
    "silver", "receita", "The latest valid revenue report per vendor and day"
)
POSITIVE_REVENUE = TableSpec(
    "silver",
    "receita_positiva",
    "Deliveries of vendor reports whose revenue is all positive",
)
DELIVERY_VERDICTS = TableSpec(
    "silver",
    "receita_entregas",
    "Each vendor delivery with the constraints it violated",
)
QUARANTINE = TableSpec(
    "silver", "quarentena", "Rejected rows of every entity, with their reasons"
)
LINE_QUARANTINE = TableSpec(
    "silver", "quarentena_linhas", "Rejected sales lines as sent, with their reasons"
)
VALIDATED_SALES = TableSpec(
    "silver",
    "vendas_declaradas",
    "Typed sales lines that meet the declared expectations",
)
EXPECTATION_COUNTS = TableSpec(
    "silver", "expectativas", "Passed and failed rows per expectation and micro-batch"
)
DRY_RUN_COUNTS = TableSpec(
    "silver",
    "expectativas_ensaio",
    "Expectation counts of trial runs, which store no lines",
)
VALID_LOG_RECORDS = TableSpec(
    "silver", "estoque_log_validos", "Log records that are complete store events"
)
DEAD_LETTERS = TableSpec(
    "silver", "estoque_log_rejeitados", "Unusable log records with their original bytes"
)
STORE_EVENTS = TableSpec(
    "silver", "eventos_loja", "Each store event once, as first received"
)
STOCK_EVENTS = TableSpec(
    "silver",
    "estoque",
    "Usable stock events of the feed, the files and the log, each once",
)
STOCK_QUARANTINE = TableSpec(
    "silver",
    "quarentena_estoque",
    "Unusable stock events, with their source and reason",
)

PRODUCTS = TableSpec(
    "gold", "dim_produto", "Products with their current name and category"
)
CALENDAR = TableSpec("gold", "dim_tempo", "Days with sales")
REGIONS = TableSpec("gold", "dim_regiao", "Regions with their macro-region")
SALES_FACT = TableSpec("gold", "fato_vendas", "One row per enriched order")
FACT_HISTORY = TableSpec(
    "gold",
    "fato_vendas_historico",
    "Every state of each order's fact row, with its validity",
)
VENDOR_FACT = TableSpec("gold", "fato_receita", "One row per vendor and day")
DAILY_KPIS = TableSpec(
    "gold", "kpi_diario", "Orders, revenue and ticket sizes per day and region"
)
PRODUCT_KPIS = TableSpec("gold", "kpi_produto", "Orders, units and revenue per product")
DAILY_PRODUCT_TOTALS = TableSpec(
    "gold",
    "produto_por_dia",
    "Totals per day, product and name, kept by the incremental job",
)
DISTINCT_DAILY_KPIS = TableSpec(
    "gold", "kpi_diario_distintos", "Daily KPIs with distinct customers and weather"
)
CATEGORY_KPIS = TableSpec(
    "gold",
    "kpi_produto_categoria",
    "Product KPIs with category, mean price and customers",
)
VENDOR_KPIS = TableSpec(
    "gold", "kpi_diario_receita", "Vendor revenue per day and region"
)
VALIDATED_SALES_KPIS = TableSpec(
    "gold", "kpi_diario_declarado", "Daily KPIs of the lines that meet the expectations"
)
LIVE_KPIS = TableSpec(
    "gold", "kpi_ao_vivo", "Running sales totals per day and region, with weather"
)
ESTIMATED_KPIS = TableSpec(
    "gold", "kpi_estimado", "Running estimates of distinct orders and customers"
)
STORE_WINDOWS = TableSpec(
    "gold", "loja_por_janela", "Closed five-minute totals per store"
)
STOCK_LEVELS = TableSpec(
    "gold",
    "nivel_estoque_versoes",
    "Recent levels per store and product; see gold.nivel_estoque",
)
DEMAND_FEATURES = TableSpec(
    "gold", "features_demanda", "Daily revenue per region with lags and calendar fields"
)
DEMAND_FORECAST = TableSpec(
    "gold", "previsao_demanda", "The champion model's revenue per day and region"
)
WEEK_FORECAST = TableSpec(
    "gold", "previsao_semana", "Forecast revenue per region for the coming days"
)
BACKTEST_ERRORS = TableSpec(
    "gold", "erros_backtest", "Errors of the revenue model per backtest period"
)
PRODUCT_FEATURES = TableSpec(
    "gold", "features_produto", "Daily units per product with lags and calendar fields"
)
PRODUCT_FORECAST = TableSpec(
    "gold", "previsao_produto", "Predicted units per product on the held-out days"
)

ALL = tuple(value for value in list(globals().values()) if isinstance(value, TableSpec))
# Streams accumulate bronze sales in these tables, so reloading only bronze would double-count every line.
RAW_SALES_DOWNSTREAM = (
    SALES_HEADERS,
    VALIDATED_SALES,
    EXPECTATION_COUNTS,
    DRY_RUN_COUNTS,
    LIVE_KPIS,
    ESTIMATED_KPIS,
)
