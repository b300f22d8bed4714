"""DuckDB reference SQL for the ingest queries."""

from marketbars.queries.shared_sql import (
    IN_RUN_PERIOD,
    WATCHLIST_MEMBERS,
    TYPED_FEED,
    TYPED_VALUES,
    USABLE_QUOTES,
    parse_date_sql,
    expand_template,
)
from marketbars.schemas import BAR_COLUMNS, VALUES

ADJUSTED_QUOTES = f"""
    SELECT seq, delivery_id, received_at, ticker, date,
           {expand_template("if(adj_close IS NULL, $, $ * (adj_close / nullif(close, 0))) AS $", ["open", "high", "low"])},
           coalesce(adj_close, close) AS close, volume
    FROM ({USABLE_QUOTES})"""

WATCHED_QUOTES = f"""
    SELECT * EXCLUDE (delivery_id) FROM ({ADJUSTED_QUOTES}) WHERE ticker IN (SELECT ticker FROM watchlists)"""

COLLECTED_QUOTES = f"{WATCHED_QUOTES} AND {IN_RUN_PERIOD}"

MISSING_TICKERS = f"""
    WITH dated AS (SELECT ticker, status FROM ({TYPED_FEED}) WHERE {IN_RUN_PERIOD})
    SELECT list_id, ticker, if(ticker IN (SELECT ticker FROM dated WHERE status = 'empty'), 'empty', 'absent') AS reason
    FROM ({WATCHLIST_MEMBERS}) WHERE ticker NOT IN (SELECT ticker FROM dated WHERE status = 'ok')"""

_FILES = rf"""
    WITH files AS (
        SELECT file_id, received_at, lines, [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS header
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{FEFF}}', ''), '\r?\n') AS lines
            FROM quote_files
        )
    ), fields AS (
        SELECT file_id, received_at, line_no::INT AS line_no,
               {expand_template("nullif(string_split(line, ',')[list_position(header, '$')], '') AS $", BAR_COLUMNS)}
        FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
        WHERE line_no > 1 AND line <> ''
    ), counts AS (
        SELECT file_id, count(*) AS data_lines, count(date) - count({parse_date_sql("date")}) AS bad_dates
        FROM fields GROUP BY file_id
    ), verdicts AS (
        SELECT file_id,
               CASE WHEN data_lines = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_columns'
                    WHEN bad_dates > 0 THEN 'bad_date' ELSE 'accepted' END AS status,
               missing_columns, data_lines, bad_dates
        FROM (
            SELECT file_id,
                   [name FOR name IN {sorted(BAR_COLUMNS)} IF NOT list_contains(header, name)] AS missing_columns,
                   coalesce(data_lines, 0) AS data_lines, coalesce(bad_dates, 0) AS bad_dates
            FROM files LEFT JOIN counts USING (file_id)
        )
    )"""

FILE_VALIDATION_RESULTS = f"{_FILES} SELECT * FROM verdicts"

RECEIVED_FILE_QUOTES = f"""{_FILES}
    SELECT file_id, line_no, ticker, try_cast(date AS DATE) AS date, {TYPED_VALUES}, received_at FROM fields f
    WHERE file_id IN (SELECT file_id FROM verdicts WHERE status = 'accepted')
      AND trim(ticker, ' ') <> '' AND f.date IS NOT NULL AND coalesce({expand_template("f.$", VALUES)}) IS NOT NULL"""

FILE_QUOTES = f"SELECT * EXCLUDE (received_at) FROM ({RECEIVED_FILE_QUOTES})"

UNPIVOTED_QUOTES = f"""
    SELECT seq, download_id, replace(upper(name), '_', '.') AS ticker, date,
           {expand_template("CASE WHEN isfinite(bar.$) THEN bar.$ END AS $", VALUES)}
    FROM (UNPIVOT wide_quotes ON COLUMNS(* EXCLUDE (seq, download_id, date)) INTO NAME name VALUE bar)
    WHERE date IS NOT NULL AND ({expand_template("NOT isnan(bar.$)", VALUES, " OR ")})"""

DOWNLOAD_QUOTES = f"""
    SELECT * REPLACE (coalesce(try_cast(trunc(volume) AS BIGINT), 0) AS volume) FROM ({UNPIVOTED_QUOTES})"""

MISSING_FROM_DOWNLOADS = f"""
    SELECT download_id, ticker, if(answered, 'empty', 'absent') AS reason FROM (
        SELECT download_id, replace(upper(name), '_', '.') AS ticker, bool_or(answered) AS answered FROM (
            UNPIVOT (SELECT download_id, COLUMNS(* EXCLUDE (seq, download_id, date)) IS NOT NULL FROM wide_quotes)
            ON COLUMNS(* EXCLUDE (download_id)) INTO NAME name VALUE answered
        ) GROUP BY download_id, ticker
    ) ANTI JOIN ({UNPIVOTED_QUOTES}) USING (download_id, ticker)"""

COMBINED_SOURCES = f"""
    SELECT source, delivery_id, file_id, download_id, ticker, date, open, high, low, close, volume FROM (
        SELECT 'feed' AS source, * FROM ({ADJUSTED_QUOTES})
        UNION ALL BY NAME SELECT 'file' AS source, * FROM ({FILE_QUOTES})
        UNION ALL BY NAME SELECT 'download' AS source, * FROM ({DOWNLOAD_QUOTES})
    )"""

TICKER_COUNTS = f"""
    SELECT ticker, count(*) AS row_count, count(DISTINCT date) AS bars, count(DISTINCT delivery_id) AS deliveries,
           min(date) AS first_date, max(date) AS last_date, max(received_at) AS last_received_at
    FROM ({USABLE_QUOTES}) GROUP BY ticker"""

DELIVERY_AUDIT = f"""
    WITH arrived AS (
        SELECT delivery_id, count(*) AS row_count, count(*) FILTER (status = 'ok') AS usable_rows,
               list(DISTINCT ticker) FILTER (status = 'ok') AS answered, max(received_at) AS received_at
        FROM ({TYPED_FEED}) GROUP BY delivery_id
    ), matched AS (
        SELECT *,
               list_sort([t FOR t IN list_distinct(tickers) IF NOT list_contains(coalesce(answered, []), t)]) AS skipped
        FROM deliveries FULL JOIN arrived USING (delivery_id)
    )
    SELECT delivery_id,
           CASE WHEN requested_at IS NULL THEN 'unlogged' WHEN error_text IS NOT NULL THEN 'failed'
                WHEN coalesce(usable_rows, 0) = 0 THEN 'no_data' WHEN len(skipped) > 0 THEN 'partial'
                ELSE 'complete' END AS status,
           len(list_distinct(tickers)) AS requested, skipped, coalesce(row_count, 0) AS row_count,
           coalesce(usable_rows, 0) AS usable_rows, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay_sec
    FROM matched"""
