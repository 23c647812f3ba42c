"""DuckDB SQL stating what several queries return, over the landed tables as views.

Written independently of the Spark code (DuckDB's JSON functions and its ASOF JOIN), and used by
the tests to check the Spark queries on real and odd data.
"""

# Bronze trades typed by the classification rules; one row per bronze row.
CLASSIFIED_TRADES = r"""
WITH src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS j
  FROM bronze_trades
), f AS (
  SELECT *,
    json_type(j, '$.t') AS t_k, json_type(j, '$.p') AS p_k, json_type(j, '$.q') AS q_k,
    json_type(j, '$.T') AS tt_k, json_type(j, '$.s') AS s_k, json_type(j, '$.m') AS m_k
  FROM src
), v AS (
  SELECT *,
    CASE WHEN t_k IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.t') AS BIGINT)
         WHEN t_k = 'DOUBLE' THEN TRY_CAST(trunc(json_extract(j, '$.t')::DOUBLE) AS BIGINT)
         WHEN t_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.t')) AS BIGINT)
         WHEN t_k = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.t')::BOOLEAN THEN 1 ELSE 0 END END AS t_v,
    CASE WHEN p_k IS NULL THEN 0.0
         WHEN p_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.p')::DOUBLE
         WHEN p_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.p')) AS DOUBLE)
         WHEN p_k = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.p')::BOOLEAN THEN 1.0 ELSE 0.0 END END AS p_v,
    CASE WHEN q_k IS NULL THEN 0.0
         WHEN q_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.q')::DOUBLE
         WHEN q_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.q')) AS DOUBLE)
         WHEN q_k = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.q')::BOOLEAN THEN 1.0 ELSE 0.0 END END AS q_v,
    CASE WHEN tt_k IS NULL THEN ingestion_timestamp
         WHEN tt_k IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.T') AS BIGINT)
         WHEN tt_k = 'DOUBLE' THEN TRY_CAST(trunc(json_extract(j, '$.T')::DOUBLE) AS BIGINT)
         WHEN tt_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.T')) AS BIGINT)
         WHEN tt_k = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.T')::BOOLEAN THEN 1 ELSE 0 END END AS ts_v
  FROM f
), r AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'PARSING_ERROR: json'
         WHEN t_v IS NULL THEN 'PARSING_ERROR: t'
         WHEN p_k IS NOT NULL AND (p_v IS NULL OR NOT isfinite(p_v)) THEN 'PARSING_ERROR: p'
         WHEN q_k IS NOT NULL AND (q_v IS NULL OR NOT isfinite(q_v)) THEN 'PARSING_ERROR: q'
         WHEN tt_k IS NOT NULL AND (ts_v IS NULL OR abs(ts_v) > 253402300799999) THEN 'PARSING_ERROR: T'
         WHEN p_v <= 0 THEN 'INVALID_PRICE_NON_POSITIVE'
         WHEN q_v <= 0 THEN 'INVALID_QUANTITY_NON_POSITIVE'
         WHEN ts_v <= 0 THEN 'INVALID_TIMESTAMP_NON_POSITIVE'
         WHEN s_k IS NOT NULL AND s_k <> 'VARCHAR' THEN 'PARSING_ERROR: s'
    END AS rejection_reason
  FROM v
)
SELECT
  CASE WHEN rejection_reason IS NULL THEN t_v END AS trade_id,
  CASE WHEN rejection_reason IS NULL THEN
    CASE WHEN s_k IS NULL OR json_extract_string(j, '$.s') = '' THEN 'unknown'
         ELSE lower(json_extract_string(j, '$.s')) END END AS symbol,
  CASE WHEN rejection_reason IS NULL THEN p_v END AS price,
  CASE WHEN rejection_reason IS NULL THEN q_v END AS quantity,
  CASE WHEN rejection_reason IS NULL THEN ts_v END AS trade_timestamp,
  CASE WHEN rejection_reason IS NULL THEN
    CASE WHEN m_k = 'BOOLEAN' THEN json_extract(j, '$.m')::BOOLEAN
         WHEN m_k = 'VARCHAR' THEN lower(trim(json_extract_string(j, '$.m'))) IN ('t', 'true', 'y', 'yes', '1')
         WHEN m_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.m')::DOUBLE <> 0
         ELSE false END END AS is_buyer_maker,
  partition_date, partition_hour,
  CASE WHEN rejection_reason IS NULL THEN strftime(epoch_ms(ts_v), '%Y-%m-%d') END AS trade_date,
  kafka_partition, kafka_offset, ingestion_timestamp, raw_json, rejection_reason
FROM r
"""

# The most recently ingested valid row per (symbol, trade_id).
DEDUPED_TRADES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_id
                               ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM ({CLASSIFIED_TRADES}) WHERE rejection_reason IS NULL
) WHERE rn = 1
"""

# Every valid item of every rate response, with the response's place among the landed rows.
RATE_ITEMS = r"""
SELECT rid, fetched_at, pos, exchange_date, usd_brl FROM (
  SELECT rid, fetched_at, pos,
    CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try(make_date(split_part(d, '/', 3)::INT, split_part(d, '/', 2)::INT, split_part(d, '/', 1)::INT)) END AS exchange_date,
    CASE WHEN regexp_full_match(val, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(val) AS DOUBLE) END AS usd_brl
  FROM (
    SELECT r.rid, r.fetched_at, i AS pos,
           trim(json_extract_string(r.body, '$[' || i || '].data')) AS d,
           json_extract_string(r.body, '$[' || i || '].valor') AS val
    FROM (SELECT row_number() OVER () AS rid, * FROM rate_responses) r,
         range(CASE WHEN json_valid(r.body) AND json_type(r.body) = 'ARRAY'
                    THEN json_array_length(r.body) ELSE 0 END::BIGINT) t(i)
  )
) WHERE exchange_date IS NOT NULL AND usd_brl IS NOT NULL
"""

# One USD/BRL rate per business date: latest response, last item within it.
PARSED_RATES = f"""
SELECT exchange_date, usd_brl FROM (
  SELECT exchange_date, usd_brl,
         row_number() OVER (PARTITION BY exchange_date ORDER BY fetched_at DESC, pos DESC) AS rn
  FROM ({RATE_ITEMS})
) WHERE rn = 1
"""

# Dates whose value differs between responses.
RATE_REVISIONS = f"""
SELECT exchange_date, count(DISTINCT usd_brl) AS values_seen,
       first(usd_brl ORDER BY fetched_at, pos DESC) AS first_value,
       last(usd_brl ORDER BY fetched_at, pos) AS last_value,
       count(DISTINCT rid) AS responses
FROM ({RATE_ITEMS}) GROUP BY exchange_date HAVING count(DISTINCT usd_brl) > 1
"""

# As-of rate of every trade date of the deduplicated trades.
ASOF_RATES = f"""
WITH cal AS (SELECT DISTINCT trade_date, trade_date::DATE AS d FROM ({DEDUPED_TRADES})),
     rates AS ({PARSED_RATES}),
     first_rate AS (SELECT exchange_date, usd_brl FROM rates ORDER BY exchange_date LIMIT 1),
     matched AS (
       SELECT cal.trade_date, cal.d, rates.exchange_date, rates.usd_brl
       FROM cal ASOF LEFT JOIN rates ON cal.d >= rates.exchange_date)
SELECT m.trade_date,
       coalesce(m.exchange_date, f.exchange_date) AS exchange_date,
       coalesce(m.usd_brl, f.usd_brl, 5.5) AS usd_brl,
       CASE WHEN coalesce(m.exchange_date, f.exchange_date) IS NULL THEN 'fallback'
            WHEN coalesce(m.exchange_date, f.exchange_date) = m.d THEN 'exact'
            WHEN coalesce(m.exchange_date, f.exchange_date) < m.d THEN 'prior'
            ELSE 'backfill' END AS fx_source
FROM matched m LEFT JOIN first_rate f ON true
"""

# Silver trades: deduplicated, with the as-of rate and the BRL price.
SILVER_TRADES = f"""
SELECT t.trade_id, t.symbol, t.price, t.quantity, t.trade_timestamp, t.is_buyer_maker,
       t.partition_date, t.partition_hour, t.trade_date, a.usd_brl, a.exchange_date, a.fx_source,
       t.price * a.usd_brl AS price_brl, t.ingestion_timestamp
FROM ({DEDUPED_TRADES}) t JOIN ({ASOF_RATES}) a USING (trade_date)
"""


def candles_sql(every_ms: int) -> str:
    """OHLCV candles of silver trades in epoch-aligned windows of ``every_ms``."""
    return f"""
SELECT symbol, epoch_ms(start) AS trade_dt,
       first(price ORDER BY trade_timestamp, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_timestamp, trade_id) AS close, sum(quantity) AS volume,
       first(price_brl ORDER BY trade_timestamp, trade_id) AS open_brl, max(price_brl) AS high_brl,
       min(price_brl) AS low_brl, last(price_brl ORDER BY trade_timestamp, trade_id) AS close_brl,
       count(trade_id) AS trade_count, strftime(epoch_ms(start), '%Y-%m-%d') AS partition_date
FROM (SELECT *, trade_timestamp - (trade_timestamp % {every_ms}) AS start FROM ({SILVER_TRADES}))
GROUP BY symbol, start
"""


VOLUME_BY_PAIR = f"""
SELECT symbol, sum(quantity) AS volume, sum(price * quantity) AS volume_usd,
       sum(price_brl * quantity) AS volume_brl, count(trade_id) AS trade_count,
       min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade
FROM ({SILVER_TRADES}) GROUP BY symbol
"""

INGEST_THROUGHPUT = """
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_messages GROUP BY ALL
"""


# Bronze quotes typed by the classification rules; one row per bronze row.
CLASSIFIED_QUOTES = r"""
WITH src AS (
  SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END AS j
  FROM bronze_quotes
), f AS (
  SELECT *, json_type(j, '$.u') AS u_k, json_type(j, '$.b') AS b_k, json_type(j, '$.a') AS a_k,
         json_type(j, '$.B') AS bq_k, json_type(j, '$.A') AS aq_k, json_type(j, '$.s') AS s_k
  FROM src
), v AS (
  SELECT *,
    CASE WHEN u_k IS NULL THEN 0
         WHEN u_k IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.u') AS BIGINT)
         WHEN u_k = 'DOUBLE' THEN TRY_CAST(trunc(json_extract(j, '$.u')::DOUBLE) AS BIGINT)
         WHEN u_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.u')) AS BIGINT)
         WHEN u_k = 'BOOLEAN' THEN CASE WHEN json_extract(j, '$.u')::BOOLEAN THEN 1 ELSE 0 END END AS u_v,
    CASE WHEN b_k IS NULL THEN 0.0 WHEN b_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.b')::DOUBLE
         WHEN b_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.b')) AS DOUBLE) END AS b_v,
    CASE WHEN a_k IS NULL THEN 0.0 WHEN a_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.a')::DOUBLE
         WHEN a_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.a')) AS DOUBLE) END AS a_v,
    CASE WHEN bq_k IS NULL THEN 0.0 WHEN bq_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.B')::DOUBLE
         WHEN bq_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.B')) AS DOUBLE) END AS bq_v,
    CASE WHEN aq_k IS NULL THEN 0.0 WHEN aq_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.A')::DOUBLE
         WHEN aq_k = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(j, '$.A')) AS DOUBLE) END AS aq_v
  FROM f
), r AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'PARSING_ERROR: json'
         WHEN u_v IS NULL THEN 'PARSING_ERROR: u'
         WHEN b_v IS NULL OR NOT isfinite(b_v) THEN 'PARSING_ERROR: b'
         WHEN a_v IS NULL OR NOT isfinite(a_v) THEN 'PARSING_ERROR: a'
         WHEN b_v < 0 OR a_v < 0 THEN 'INVALID_BID_ASK_PRICE_NEGATIVE'
         WHEN bq_v IS NULL OR NOT isfinite(bq_v) THEN 'PARSING_ERROR: B'
         WHEN aq_v IS NULL OR NOT isfinite(aq_v) THEN 'PARSING_ERROR: A'
         WHEN s_k IS NOT NULL AND s_k <> 'VARCHAR' THEN 'PARSING_ERROR: s'
    END AS rejection_reason
  FROM v
)
SELECT
  CASE WHEN rejection_reason IS NULL THEN u_v END AS update_id,
  CASE WHEN rejection_reason IS NULL THEN
    CASE WHEN s_k IS NULL OR json_extract_string(j, '$.s') = '' THEN 'unknown'
         ELSE lower(json_extract_string(j, '$.s')) END END AS symbol,
  CASE WHEN rejection_reason IS NULL THEN b_v END AS best_bid_price,
  CASE WHEN rejection_reason IS NULL THEN bq_v END AS best_bid_qty,
  CASE WHEN rejection_reason IS NULL THEN a_v END AS best_ask_price,
  CASE WHEN rejection_reason IS NULL THEN aq_v END AS best_ask_qty,
  CASE WHEN rejection_reason IS NULL THEN a_v - b_v END AS spread,
  partition_date, partition_hour, kafka_partition, kafka_offset, ingestion_timestamp, raw_json,
  rejection_reason
FROM r
"""

# The most recently ingested valid quote per (symbol, update_id).
DEDUPED_QUOTES = f"""
SELECT update_id, symbol, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty, spread,
       partition_date, partition_hour FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, update_id
                               ORDER BY ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM ({CLASSIFIED_QUOTES}) WHERE rejection_reason IS NULL
) WHERE rn = 1
"""


def spread_sql(by: str) -> str:
    """Spread statistics of deduplicated quotes grouped by ``by``."""
    return f"""
SELECT {by}, avg(spread) AS avg_spread, max(spread) AS max_spread, min(spread) AS min_spread,
       avg(best_bid_price) AS avg_bid_price, avg(best_ask_price) AS avg_ask_price,
       count(update_id) AS ticker_count
FROM ({DEDUPED_QUOTES}) GROUP BY {by}
"""


CROSSED_QUOTES = f"""
SELECT symbol, partition_date, count(*) AS quotes, count_if(spread < 0) AS crossed,
       count_if(best_bid_price = 0 OR best_ask_price = 0) AS zero_price,
       count_if(best_bid_qty < 0 OR best_ask_qty < 0) AS negative_size
FROM ({DEDUPED_QUOTES}) GROUP BY symbol, partition_date
"""

VOLUME_BY_PAIR_HOURLY = f"""
SELECT symbol, epoch_ms(trade_timestamp - trade_timestamp % 3600000) AS window_start,
       sum(quantity) AS volume, sum(price * quantity) AS volume_usd,
       sum(price_brl * quantity) AS volume_brl, count(trade_id) AS trade_count
FROM ({SILVER_TRADES}) GROUP BY ALL
"""

TOP_PAIRS_BY_VOLUME = f"""
SELECT trade_date, rank::INT AS rank, symbol, volume_brl FROM (
  SELECT trade_date, symbol, volume_brl,
         row_number() OVER (PARTITION BY trade_date ORDER BY volume_brl DESC NULLS LAST, symbol) AS rank
  FROM (SELECT trade_date, symbol, sum(price_brl * quantity) AS volume_brl
        FROM ({SILVER_TRADES}) GROUP BY trade_date, symbol)
) WHERE rank <= 10
"""

LATE_TRADES = f"""
SELECT symbol, trade_date, count(*) AS trades, count_if(partition_date <> trade_date) AS other_partition,
       count_if(ingestion_timestamp - trade_timestamp > 3600000) AS late,
       max(ingestion_timestamp - trade_timestamp) AS max_lag_ms
FROM ({SILVER_TRADES}) GROUP BY symbol, trade_date
"""

DUPLICATE_TRADES = f"""
SELECT symbol, trade_id, count(*) AS copies,
       count(DISTINCT (price, quantity, trade_timestamp, is_buyer_maker)) AS versions,
       count(DISTINCT (price, quantity, trade_timestamp, is_buyer_maker)) > 1 AS conflicting,
       min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
FROM ({CLASSIFIED_TRADES}) WHERE rejection_reason IS NULL
GROUP BY symbol, trade_id HAVING count(*) > 1
"""

SILVER_STAGE_COUNTS = f"""
SELECT 'bronze_trades' AS source_table, count(*) AS rows_read, count(rejection_reason) AS rejected,
       count_if(starts_with(rejection_reason, 'PARSING_ERROR')) AS parse_errors,
       count(DISTINCT CASE WHEN rejection_reason IS NULL THEN (symbol, trade_id) END) AS kept,
       count_if(rejection_reason IS NULL)
         - count(DISTINCT CASE WHEN rejection_reason IS NULL THEN (symbol, trade_id) END) AS duplicates
FROM ({CLASSIFIED_TRADES})
UNION ALL
SELECT 'bronze_book_ticker', count(*), count(rejection_reason),
       count_if(starts_with(rejection_reason, 'PARSING_ERROR')),
       count(DISTINCT CASE WHEN rejection_reason IS NULL THEN (symbol, update_id) END),
       count_if(rejection_reason IS NULL)
         - count(DISTINCT CASE WHEN rejection_reason IS NULL THEN (symbol, update_id) END)
FROM ({CLASSIFIED_QUOTES})
"""


def _rejections(classified: str, table: str) -> str:
    return f"""
SELECT '{table}' AS source_table, rejection_reason, partition_date FROM (
  SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ingestion_timestamp DESC) AS rn
  FROM ({classified}) WHERE rejection_reason IS NOT NULL
) WHERE rn = 1
"""


REJECTION_SUMMARY = f"""
SELECT source_table, rejection_reason, partition_date, count(*) AS rejected FROM (
  {_rejections(CLASSIFIED_TRADES, "bronze_trades")}
  UNION ALL
  {_rejections(CLASSIFIED_QUOTES, "bronze_book_ticker")}
) GROUP BY ALL
"""


QUALITY_GATE = f"""
WITH t AS (SELECT * FROM ({CLASSIFIED_TRADES})), q AS (SELECT * FROM ({CLASSIFIED_QUOTES})),
     tk AS (SELECT * FROM ({DEDUPED_TRADES})),
     counts AS (
  SELECT 'trades_parse_errors' AS check_name, (SELECT count_if(starts_with(rejection_reason, 'PARSING_ERROR')) FROM t) AS violations
  UNION ALL SELECT 'quotes_parse_errors', (SELECT count_if(starts_with(rejection_reason, 'PARSING_ERROR')) FROM q)
  UNION ALL SELECT 'trades_bad_price', (SELECT count_if(rejection_reason = 'INVALID_PRICE_NON_POSITIVE') FROM t)
  UNION ALL SELECT 'quotes_bad_price', (SELECT count_if(rejection_reason = 'INVALID_BID_ASK_PRICE_NEGATIVE') FROM q)
  UNION ALL SELECT 'trades_duplicates', (SELECT count_if(rejection_reason IS NULL) FROM t) - (SELECT count(*) FROM tk)
  UNION ALL SELECT 'quotes_duplicates', (SELECT count_if(rejection_reason IS NULL) FROM q) - (SELECT count(*) FROM ({DEDUPED_QUOTES}))
  UNION ALL SELECT 'trades_late', (SELECT count_if(ingestion_timestamp - trade_timestamp > 3600000) FROM tk)
  UNION ALL SELECT 'fx_fallback', (SELECT count_if(fx_source IN ('fallback', 'backfill')) FROM ({ASOF_RATES}))
)
SELECT check_name, violations::BIGINT AS violations, violations <= 0 AS passed FROM counts
"""


def resample_sql(every_ms: int, label: str) -> str:
    """Coarser candles rolled up from the one-minute candles."""
    return f"""
SELECT symbol, epoch_ms(start) AS trade_dt,
       first(open ORDER BY trade_dt) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_dt) AS close, sum(volume) AS volume,
       first(open_brl ORDER BY trade_dt) AS open_brl, max(high_brl) AS high_brl,
       min(low_brl) AS low_brl, last(close_brl ORDER BY trade_dt) AS close_brl,
       sum(trade_count)::BIGINT AS trade_count, strftime(epoch_ms(start), '%Y-%m-%d') AS partition_date,
       '{label}' AS every
FROM (SELECT *, epoch_ms(trade_dt) - epoch_ms(trade_dt) % {every_ms} AS start FROM ({candles_sql(60_000)}))
GROUP BY symbol, start
"""


CANDLE_RESAMPLE = " UNION ALL ".join(
    f"({resample_sql(ms, label)})" for ms, label in
    ((300_000, "5 minutes"), (900_000, "15 minutes"), (3_600_000, "1 hour"), (86_400_000, "1 day")))

MARKET_DAILY_STAR = f"""
SELECT d.symbol, strftime(d.trade_dt, '%Y-%m-%d') AS day, d.open, d.high, d.low, d.close, d.volume,
       d.close_brl, d.trade_count, m.avg_spread, m.max_spread, m.min_spread, m.avg_bid_price,
       m.avg_ask_price, m.ticker_count
FROM ({resample_sql(86_400_000, "1 day")}) d
LEFT JOIN ({spread_sql("symbol, partition_date")}) m
  ON m.symbol = d.symbol AND m.partition_date = strftime(d.trade_dt, '%Y-%m-%d')
"""

# Every element of every kline response that is itself an array, typed by position.
PARSED_KLINES = r"""
SELECT upper(trim(symbol)) AS symbol, "interval", pos,
  TRY_CAST(json_extract_string(el, '$[0]') AS BIGINT) AS open_time,
  TRY_CAST(json_extract_string(el, '$[1]') AS DOUBLE) AS open,
  TRY_CAST(json_extract_string(el, '$[2]') AS DOUBLE) AS high,
  TRY_CAST(json_extract_string(el, '$[3]') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(el, '$[4]') AS DOUBLE) AS close,
  TRY_CAST(json_extract_string(el, '$[5]') AS DOUBLE) AS volume,
  TRY_CAST(json_extract_string(el, '$[6]') AS BIGINT) AS close_time,
  TRY_CAST(json_extract_string(el, '$[7]') AS DOUBLE) AS quote_asset_volume,
  TRY_CAST(json_extract_string(el, '$[8]') AS BIGINT) AS number_of_trades,
  TRY_CAST(json_extract_string(el, '$[9]') AS DOUBLE) AS taker_buy_base_asset_volume,
  TRY_CAST(json_extract_string(el, '$[10]') AS DOUBLE) AS taker_buy_quote_asset_volume,
  fetched_at
FROM (
  SELECT k.symbol, k."interval", k.fetched_at, i AS pos, json_extract(k.body, '$[' || i || ']') AS el
  FROM kline_responses k,
       range(CASE WHEN json_valid(k.body) AND json_type(k.body) = 'ARRAY'
                  THEN json_array_length(k.body) ELSE 0 END::BIGINT) t(i)
) WHERE json_type(el) = 'ARRAY'
"""

LATEST_KLINES = f"""
SELECT * EXCLUDE (pos, fetched_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY fetched_at DESC, pos DESC) AS rn
  FROM ({PARSED_KLINES}) WHERE open_time IS NOT NULL
) WHERE rn = 1
"""


# Topic records with the bronze error they get (NULL when accepted) and the bronze symbol.
CLASSIFIED_RECORDS = r"""
WITH d AS (
  SELECT topic, "partition"::BIGINT AS kafka_partition, "offset" AS kafka_offset, value,
         TRY(decode(value)) AS text FROM topic_messages
), j AS (
  SELECT *, CASE WHEN text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT' THEN text::JSON END AS j
  FROM d
), k AS (
  SELECT *, json_type(j, '$.s') AS s_k, json_type(j, '$.E') AS e_k, json_type(j, '$.T') AS t_k,
         TRY_CAST(json_extract(j, '$.E') AS DOUBLE) AS e_num, TRY_CAST(json_extract(j, '$.T') AS DOUBLE) AS t_num
  FROM j
), c AS (
  SELECT *,
    e_k IS NOT NULL AND e_k <> 'NULL' AND NOT (e_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND e_num = 0) AS use_e,
    t_k IS NOT NULL AND t_k <> 'NULL' AND NOT (t_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND t_num = 0) AS use_t
  FROM k
)
SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN j IS NULL THEN 'PARSING_ERROR: json'
       WHEN s_k IS NOT NULL AND s_k <> 'VARCHAR' THEN 'PARSING_ERROR: s'
       WHEN use_e AND NOT (e_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(e_num) <= 253402300799999) THEN 'PARSING_ERROR: E'
       WHEN NOT use_e AND use_t AND NOT (t_k IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(t_num) <= 253402300799999) THEN 'PARSING_ERROR: T'
  END AS error,
  CASE WHEN s_k IS NULL OR json_extract_string(j, '$.s') = '' THEN 'unknown'
       ELSE lower(json_extract_string(j, '$.s')) END AS symbol
FROM c
"""

INGEST_STAGE_COUNTS = f"""
SELECT topic, count(*) AS records_read, count_if(error IS NULL) AS bronze_rows,
       count_if(error IS NOT NULL) AS dead_letters,
       count_if(error IS NULL AND symbol = 'unknown') AS unknown_symbol
FROM ({CLASSIFIED_RECORDS}) GROUP BY topic
"""

BRONZE_TABLE_ROUTE = f"""
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN contains(topic, 'trades') THEN 'trades'
            WHEN contains(topic, 'book_ticker') THEN 'book_ticker' ELSE 'unknown' END AS bronze_table
FROM ({CLASSIFIED_RECORDS}) WHERE error IS NULL
"""


CANDLE_GAPS = f"""
SELECT symbol, prev_dt + INTERVAL 1 MINUTE AS gap_start, trade_dt - INTERVAL 1 MINUTE AS gap_end,
       (epoch_ms(trade_dt) - epoch_ms(prev_dt)) // 60000 - 1 AS minutes
FROM (SELECT symbol, trade_dt, lag(trade_dt) OVER (PARTITION BY symbol ORDER BY trade_dt) AS prev_dt
      FROM ({candles_sql(60_000)}))
WHERE prev_dt IS NOT NULL AND epoch_ms(trade_dt) - epoch_ms(prev_dt) > 60000
"""

PRICE_CHANGE_24H = f"""
WITH c AS ({candles_sql(60_000)}),
     l AS (SELECT symbol, max(trade_dt) AS last_dt, arg_max(close, trade_dt) AS last_close,
                  arg_max(close_brl, trade_dt) AS last_close_brl FROM c GROUP BY symbol),
     p AS (SELECT c.symbol, max(c.trade_dt) AS prior_dt, arg_max(c.close, c.trade_dt) AS prior_close,
                  arg_max(c.close_brl, c.trade_dt) AS prior_close_brl
           FROM c JOIN l USING (symbol) WHERE c.trade_dt <= l.last_dt - INTERVAL 24 HOUR GROUP BY c.symbol)
SELECT l.symbol, last_dt, last_close, last_close_brl, prior_dt, prior_close, prior_close_brl,
       CASE WHEN prior_close <> 0 THEN 100 * (last_close / prior_close - 1) END AS change_pct,
       CASE WHEN prior_close_brl <> 0 THEN 100 * (last_close_brl / prior_close_brl - 1) END AS change_brl_pct
FROM l LEFT JOIN p USING (symbol)
"""

VOLATILITY = f"""
SELECT symbol, day, count(r) AS returns, stddev_samp(r) AS vol_usd, stddev_samp(rb) AS vol_brl,
       stddev_samp(rb) - stddev_samp(r) AS vol_diff
FROM (
  SELECT symbol, trade_dt::DATE AS day,
         CASE WHEN close > 0 AND prev_close > 0 THEN ln(close / prev_close) END AS r,
         CASE WHEN close_brl > 0 AND prev_close_brl > 0 THEN ln(close_brl / prev_close_brl) END AS rb
  FROM (SELECT *, lag(close) OVER w AS prev_close, lag(close_brl) OVER w AS prev_close_brl
        FROM ({candles_sql(60_000)}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_dt))
) GROUP BY symbol, day
"""


KLINE_LIVE_RECONCILE = f"""
SELECT c.symbol, c.trade_dt, c.open AS live_open, c.close AS live_close, c.volume AS live_volume,
       c.trade_count AS live_trades, k.open AS kline_open, k.close AS kline_close,
       k.volume AS kline_volume, k.number_of_trades AS kline_trades,
       c.close - k.close AS close_diff, c.volume - k.volume AS volume_diff
FROM ({candles_sql(60_000)}) c
JOIN (SELECT lower(symbol) AS symbol, epoch_ms(open_time) AS trade_dt, open, close, volume, number_of_trades
      FROM ({LATEST_KLINES}) WHERE "interval" = '1m') k
  ON c.symbol = k.symbol AND c.trade_dt = k.trade_dt
"""

ORACLE_SQL: dict[str, str] = {
    "trade_classify": CLASSIFIED_TRADES,
    "trade_dedup": f"""SELECT trade_id, symbol, price, quantity, trade_timestamp, is_buyer_maker,
                              partition_date, partition_hour, trade_date FROM ({DEDUPED_TRADES})""",
    "fx_rates_parse": PARSED_RATES,
    "fx_asof_join": ASOF_RATES,
    "volume_by_pair": VOLUME_BY_PAIR,
    "ingest_throughput": INGEST_THROUGHPUT,
    "quote_classify": CLASSIFIED_QUOTES,
    "quote_dedup": DEDUPED_QUOTES,
    "crossed_quote_report": CROSSED_QUOTES,
    "volume_by_pair_hourly": VOLUME_BY_PAIR_HOURLY,
    "top_pairs_by_volume_daily": TOP_PAIRS_BY_VOLUME,
    "late_trade_report": LATE_TRADES,
    "duplicate_trade_report": DUPLICATE_TRADES,
    "silver_stage_counts": SILVER_STAGE_COUNTS,
    "rejection_summary_daily": REJECTION_SUMMARY,
    "fx_rate_revisions": RATE_REVISIONS,
    "quality_gate": QUALITY_GATE,
    "market_daily_star": MARKET_DAILY_STAR,
    "kline_parse": f"SELECT * EXCLUDE (pos) FROM ({PARSED_KLINES})",
    "kline_latest": LATEST_KLINES,
    "candle_gap_minutes": CANDLE_GAPS,
    "price_change_24h": PRICE_CHANGE_24H,
    "volatility_usd_brl": VOLATILITY,
    "kline_live_reconcile": KLINE_LIVE_RECONCILE,
}
