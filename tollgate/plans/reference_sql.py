"""Reference SQL of the reports that plain SQL can state, written for DuckDB over the input tables
registered as views under their own names. Tests compare each Spark job with its statement."""

READINGS_DAILY_ROLLUP_SQL = """
SELECT source_id, window_date, unit, count(*) AS rows, count(DISTINCT entity_id) AS entities,
       sum(measure)::BIGINT AS measure_sum, min(measure) AS measure_min, max(measure) AS measure_max,
       avg(measure)::DOUBLE AS measure_avg, avg(confidence)::DOUBLE AS confidence_avg,
       count(*) FILTER (WHERE restated) AS restated_rows
FROM measure_prod GROUP BY source_id, window_date, unit
"""

LEDGER_MONTHLY_ROLLUP_SQL = """
SELECT date_trunc('month', entry_date)::DATE AS month, upper(trim(status)) AS status_std, count(*) AS rows,
       count(DISTINCT account_ref) AS accounts, sum(amount)::DECIMAL(38,2) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max, sum(qty)::BIGINT AS qty_sum
FROM ledger_prod GROUP BY 1, 2
"""

BI_MERGE_ALL_SOURCES_SQL = """
WITH per AS (
  SELECT source_id, window_date, unit, count(*) AS rows, sum(measure) AS measure_sum,
         count(DISTINCT entity_id) AS entities
  FROM measure_prod
  WHERE source_id IN (SELECT source_id FROM table_registry
                      WHERE table_name = 'readings' AND status IN ('ACTIVE', 'PAUSED'))
  GROUP BY 1, 2, 3)
SELECT window_date, unit, count(*) AS sources, sum(rows)::BIGINT AS rows,
       sum(measure_sum)::BIGINT AS measure_sum, sum(entities)::BIGINT AS entities
FROM per GROUP BY 1, 2
"""

HOURLY_PREAGGREGATE_SQL = """
SELECT user_id, h AS window_start, h + INTERVAL 1 HOUR AS window_end, h::DATE AS window_date,
       hour(h)::INT AS window_bucket, count(*) AS events, sum(value)::DOUBLE AS measure,
       count(*) FILTER (WHERE event_type = 'error') AS errors
FROM (SELECT *, date_trunc('hour', ts) AS h FROM events) GROUP BY user_id, h
"""

SUBMISSION_VS_PRODUCTION_SQL = """
WITH l AS (SELECT source_id, (received_at AT TIME ZONE 'UTC')::DATE AS d, count(*) AS n FROM inbox GROUP BY 1, 2),
     r AS (SELECT source_id, (created_at AT TIME ZONE 'UTC')::DATE AS d, count(*) AS n FROM measure_prod GROUP BY 1, 2)
SELECT coalesce(l.source_id, r.source_id) AS source_id, coalesce(l.d, r.d) AS day,
       coalesce(l.n, 0) AS submitted, coalesce(r.n, 0) AS loaded
FROM l FULL JOIN r ON l.source_id = r.source_id AND l.d = r.d
"""

REGISTRY_LISTING_SQL = """
WITH c AS (SELECT source_id, table_name, count(*) FILTER (WHERE effective_to IS NULL) AS n,
                  max(schema_version) AS v FROM column_registry GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY t.source_slug, t.table_name, t.source_id)::INT AS position, t.source_id,
       t.source_slug, t.source_type, t.table_name, t.load_type, t.status, coalesce(c.n, 0) AS columns, c.v AS version
FROM table_registry t LEFT JOIN c USING (source_id, table_name)
"""

CURRENT_COLUMNS_SQL = """
SELECT source_id, table_name, column_order, column_name, target_data_type, is_nullable, is_primary_key
FROM column_registry WHERE effective_to IS NULL
"""

REMOTE_SCHEMA_LIST_SQL = """
SELECT schema_name, count(DISTINCT table_name) AS tables FROM remote_columns
WHERE NOT (schema_name LIKE 'pg\\_%' ESCAPE '\\' OR schema_name = 'information_schema')
GROUP BY 1 HAVING count(DISTINCT table_name) > 0
"""

REMOTE_TABLE_LIST_SQL = """
SELECT table_name, greatest(max(row_estimate), 0) AS rows, count(DISTINCT column_name) AS cols
FROM remote_columns WHERE schema_name = 'erp00' AND table_name IS NOT NULL AND lower(table_name) LIKE '%inv%'
GROUP BY 1
"""

LAST_SUCCESS_SQL = """
SELECT source_id, table_name, max(ended_at) AS last_ok FROM run_log
WHERE status = 'success' AND ended_at IS NOT NULL AND source_id IS NOT NULL GROUP BY 1, 2
"""

QUARANTINE_RATE_DAILY_SQL = """
WITH g AS (SELECT source_id, table_name, (started_at AT TIME ZONE 'UTC')::DATE AS run_date,
                  sum(rows_quarantined)::BIGINT AS quarantined, sum(rows_processed)::BIGINT AS processed
           FROM run_log WHERE stage = 'PRODUCTION' GROUP BY 1, 2, 3)
SELECT *, CASE WHEN processed <> 0 THEN round(quarantined * 100.0 / processed, 2)::DOUBLE END AS rate_pct,
       coalesce(CASE WHEN processed <> 0 THEN round(quarantined * 100.0 / processed, 2) END > 5, false) AS pause
FROM g
"""

BACKLOG_BY_TABLE_SQL = """
WITH q AS (SELECT source_id, table_name, sum(row_count) AS r, count(*) AS b FROM qbatch_log
           WHERE resolution_status = 'open' GROUP BY 1, 2),
     w AS (SELECT source_id, table_name, sum(row_count) AS r, count(*) AS b, min(created_at) AS o FROM wbatch_log
           WHERE status = 'pending' GROUP BY 1, 2)
SELECT coalesce(q.source_id, w.source_id) AS source_id, coalesce(q.table_name, w.table_name) AS table_name,
       coalesce(q.r, 0)::BIGINT AS qtn_rows, coalesce(q.b, 0)::BIGINT AS qtn_batches,
       coalesce(w.r, 0)::BIGINT AS wait_rows, coalesce(w.b, 0)::BIGINT AS wait_batches, w.o AS wait_oldest
FROM q FULL JOIN w ON q.source_id = w.source_id AND q.table_name = w.table_name
"""

WAITING_STATS_SQL = """
SELECT count(*) AS batches, coalesce(sum(row_count), 0)::BIGINT AS rows, min(created_at) AS oldest,
       count(DISTINCT source_id) AS sources
FROM wbatch_log WHERE status = 'pending'
"""

QUARANTINE_STATS_SQL = """
SELECT count(*) AS batches, coalesce(sum(row_count), 0)::BIGINT AS rows, min(created_at) AS oldest,
       count(DISTINCT reason) AS reasons
FROM qbatch_log WHERE resolution_status = 'open'
"""

OPEN_QUARANTINE_REASONS_SQL = """
WITH g AS (SELECT source_id, table_name, reason, sum(row_count)::BIGINT AS rows, count(*) AS batches
           FROM qbatch_log WHERE resolution_status = 'open' GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (ORDER BY rows DESC, source_id, table_name, reason)::INT AS rank FROM g
"""

PARTITION_SIZES_SQL = """
WITH g AS (SELECT load_date, count(*) AS rows, count(DISTINCT batch_id) AS batches,
                  count(*) FILTER (WHERE restated) AS restated_rows FROM ledger_prod GROUP BY 1)
SELECT *, (SELECT count(DISTINCT load_date) FROM ledger_prod) AS partitions FROM g
"""

ORPHAN_FILES_SQL = """
SELECT file_id, source_id, table_name, processing_status, row_count, landing_timestamp FROM landed_files f
WHERE NOT EXISTS (SELECT 1 FROM run_log r WHERE r.stage = 'EXTRACT' AND r.source_id = f.source_id
                  AND r.table_name = f.table_name)
"""

TENURE_WINDOW_PULL_SQL = """
SELECT entry_id, account_ref, amount, entry_date, qty, load_date FROM ledger_prod
WHERE entry_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30' AND qty >= 5
"""

REJECT_PENDING_SQL = """
SELECT wbatch_id, table_name, row_count, 'rejected' AS status, 'svc-review' AS resolved_by,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS resolved_at
FROM wbatch_log WHERE status = 'pending' AND table_name IN ('ledger_entries', 'readings')
  AND created_at < TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

IGNORE_QUARANTINE_SQL = """
SELECT qbatch_id, reason, row_count, 'ignored' AS resolution_status, 'svc-review' AS resolved_by,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS resolved_at
FROM qbatch_log WHERE resolution_status = 'open' AND starts_with(reason, 'over_length')
"""

RAW_RUN_TAIL_SQL = """
SELECT id, run_id, stage, status, rows_processed, rows_to_production, rows_to_waiting, rows_quarantined,
       error_message, started_at
FROM run_log ORDER BY id DESC LIMIT 20
"""

CONSOLE_RECENT_SQL = """
SELECT id, ran_at, status, row_count, elapsed_ms, left(statement_text, 90) AS statement
FROM console_log ORDER BY id DESC LIMIT 30
"""

FRESHNESS_SLA_SQL = """
WITH ok AS (SELECT source_id, table_name, max(ended_at) AS last_ok FROM run_log
            WHERE status = 'success' AND ended_at IS NOT NULL AND source_id IS NOT NULL GROUP BY 1, 2)
SELECT t.source_id, t.table_name, t.max_delay_minutes, ok.last_ok,
       floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - ok.last_ok) / 60)::BIGINT AS delay_minutes,
       CASE WHEN ok.last_ok IS NULL THEN true
            ELSE floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - ok.last_ok) / 60) > t.max_delay_minutes END AS breach
FROM table_registry t LEFT JOIN ok USING (source_id, table_name) WHERE t.max_delay_minutes IS NOT NULL
"""

SLA_ADHERENCE_SQL = """
WITH p AS (SELECT source_id, table_name, max_delay_minutes FROM table_registry WHERE max_delay_minutes IS NOT NULL),
l AS (SELECT DISTINCT p.*, r.ended_at AS completed_at FROM p JOIN run_log r USING (source_id, table_name)
      WHERE r.stage = 'PRODUCTION' AND r.status = 'success' AND r.ended_at IS NOT NULL
      UNION ALL SELECT *, NULL FROM p),
e AS (SELECT *, row_number() OVER w AS load_no, lag(completed_at) OVER w + to_minutes(max_delay_minutes) AS expected_at
      FROM l WINDOW w AS (PARTITION BY source_id, table_name ORDER BY completed_at NULLS LAST)),
b AS (SELECT *, CASE WHEN completed_at IS NOT NULL THEN completed_at > expected_at
                     WHEN load_no = 1 OR expected_at < TIMESTAMP '2026-01-01 00:00:00' THEN true END AS breach FROM e)
SELECT source_id, table_name, load_no, completed_at, expected_at, breach,
       100.0 * count(*) FILTER (WHERE NOT breach) OVER w / nullif(count(breach) OVER w, 0) AS adherence_pct
FROM b WINDOW w AS (PARTITION BY source_id, table_name ORDER BY load_no)
"""

INBOX_EXTRACT_SQL = """
SELECT i.id, i.entity_id, i.window_start, i.window_end, i.measure, i.unit, i.confidence, i.batch_id,
       s.source_slug AS source_system, DATE '2026-01-01' AS load_date
FROM inbox i LEFT JOIN (SELECT DISTINCT source_id, source_slug FROM table_registry) s USING (source_id)
WHERE i.extracted_at IS NULL
"""

LAYER_ROW_COUNTS_SQL = """
SELECT t.source_id, t.table_name,
       CASE WHEN t.table_name = 'readings' THEN (SELECT count(*) FROM inbox i WHERE i.source_id = t.source_id) END AS intake,
       CASE WHEN t.table_name = 'readings' THEN (SELECT count(*) FROM measure_prod m WHERE m.source_id = t.source_id)
            WHEN t.table_name = 'ledger_entries' THEN (SELECT count(*) FROM ledger_prod l WHERE l.source_system = t.source_slug)
       END AS production
FROM table_registry t
"""

TOTALS_24H_SQL = """
WITH r AS (SELECT * FROM run_log WHERE stage = 'PRODUCTION' AND status = 'success'),
     n AS (SELECT TIMESTAMPTZ '2026-01-01 00:00:00+00' AS now),
     s AS (SELECT
       coalesce(sum(rows_to_production) FILTER (WHERE ended_at > now - INTERVAL 24 HOUR), 0)::BIGINT AS prod_24h,
       coalesce(sum(rows_to_production) FILTER (WHERE ended_at > now - INTERVAL 48 HOUR
                                                AND ended_at <= now - INTERVAL 24 HOUR), 0)::BIGINT AS prod_prev_24h,
       coalesce(sum(rows_quarantined) FILTER (WHERE ended_at > now - INTERVAL 24 HOUR), 0)::BIGINT AS qtn_24h,
       coalesce(sum(rows_to_waiting) FILTER (WHERE ended_at > now - INTERVAL 24 HOUR), 0)::BIGINT AS wait_24h
       FROM r, n)
SELECT *, CASE WHEN prod_prev_24h <> 0 THEN (prod_24h - prod_prev_24h) * 100.0 / prod_prev_24h END::DOUBLE AS delta_pct,
       CASE WHEN prod_24h + qtn_24h + wait_24h = 0 THEN 0.0
            ELSE qtn_24h * 100.0 / (prod_24h + qtn_24h + wait_24h) END::DOUBLE AS qtn_rate
FROM s
"""

HOURLY_BUCKETS_SQL = """
WITH n AS (SELECT date_trunc('hour', TIMESTAMPTZ '2026-01-01 00:00:00+00') AS h),
     edges AS (SELECT h - k * INTERVAL 1 HOUR AS edge FROM n, range(16) t(k)),
     r AS (SELECT date_trunc('hour', ended_at) AS edge, sum(coalesce(rows_to_production, 0)) AS p,
                  sum(coalesce(rows_quarantined, 0)) AS q, sum(coalesce(rows_to_waiting, 0)) AS w
           FROM run_log WHERE stage = 'PRODUCTION' AND status = 'success'
             AND ended_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 16 HOUR GROUP BY 1)
SELECT e.edge, coalesce(p, 0)::BIGINT AS prod, coalesce(q, 0)::BIGINT AS qtn, coalesce(w, 0)::BIGINT AS wait,
       CASE WHEN coalesce(p, 0) + coalesce(q, 0) + coalesce(w, 0) = 0 THEN 0.0
            ELSE round(coalesce(q, 0) * 100.0 / (coalesce(p, 0) + coalesce(q, 0) + coalesce(w, 0)), 2) END::DOUBLE AS qtn_rate
FROM edges e LEFT JOIN r USING (edge)
"""

PENDING_AT_EDGES_SQL = """
WITH n AS (SELECT date_trunc('hour', TIMESTAMPTZ '2026-01-01 00:00:00+00') AS h),
     edges AS (SELECT h - k * INTERVAL 1 HOUR AS edge FROM n, range(16) t(k)),
     c AS (SELECT * FROM wbatch_log
           WHERE status = 'pending' OR resolved_at > TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 16 HOUR)
SELECT e.edge, count(c.wbatch_id) AS pending
FROM edges e LEFT JOIN c ON c.created_at <= e.edge AND (c.resolved_at IS NULL OR c.resolved_at > e.edge)
GROUP BY e.edge
"""

RUN_ROLLUP_SQL = """
WITH g AS (
  SELECT run_id, max(source_id) AS source_id, max(table_name) AS table_name, max(triggered_by) AS triggered_by,
         min(started_at) AS started_at, max(ended_at) AS ended_at,
         CASE WHEN count(*) FILTER (WHERE stage = 'EXTRACT') = 0 THEN NULL
              WHEN bool_or(stage = 'EXTRACT' AND status = 'failed') THEN 'failed'
              WHEN bool_or(stage = 'EXTRACT' AND status = 'running') THEN 'running' ELSE 'success' END AS extract_state,
         CASE WHEN count(*) FILTER (WHERE stage = 'PRODUCTION') = 0 THEN NULL
              WHEN bool_or(stage = 'PRODUCTION' AND status = 'failed') THEN 'failed'
              WHEN bool_or(stage = 'PRODUCTION' AND status = 'running') THEN 'running' ELSE 'success' END AS transform_state,
         sum(rows_processed) FILTER (WHERE stage = 'EXTRACT')::BIGINT AS rows_processed,
         sum(rows_to_production)::BIGINT AS rows_to_production, sum(rows_to_waiting)::BIGINT AS rows_to_waiting,
         sum(rows_quarantined)::BIGINT AS rows_quarantined, min(error_message) AS error_message
  FROM run_log GROUP BY run_id)
SELECT run_id, source_id, table_name, triggered_by, started_at, ended_at,
       round(epoch_us(ended_at - started_at) / 1e6, 2)::DECIMAL(12,2) AS duration_s, extract_state, transform_state,
       CASE WHEN 'failed' IN (extract_state, transform_state) THEN 'failed'
            WHEN 'running' IN (extract_state, transform_state) THEN 'running' ELSE 'success' END AS status,
       rows_processed, rows_to_production, rows_to_waiting, rows_quarantined,
       coalesce(ceil(rows_processed / 100000), 0)::BIGINT AS extract_batches, error_message
FROM g
"""

LATEST_STAGE_STATE_SQL = """
WITH r AS (SELECT * FROM run_log WHERE source_id IS NOT NULL),
     latest AS (SELECT source_id, table_name, arg_max(run_id, id) AS run_id FROM r GROUP BY 1, 2),
     rows AS (SELECT r.* FROM r JOIN latest USING (source_id, table_name, run_id))
SELECT source_id, table_name, max(run_id) AS run_id,
       CASE WHEN bool_or(stage = 'EXTRACT' AND status = 'failed') THEN 'crit'
            WHEN bool_or(stage = 'EXTRACT' AND status = 'running') THEN 'run'
            WHEN bool_or(stage = 'EXTRACT' AND status = 'success') THEN 'ok'
            WHEN bool_or(stage = 'EXTRACT') THEN 'warn' ELSE 'idle' END AS extract_dot,
       CASE WHEN bool_or(stage = 'PRODUCTION' AND status = 'failed') THEN 'crit'
            WHEN bool_or(stage = 'PRODUCTION' AND status = 'running') THEN 'run'
            WHEN bool_or(stage = 'PRODUCTION' AND status = 'success') THEN 'ok'
            WHEN bool_or(stage = 'PRODUCTION') THEN 'warn' ELSE 'idle' END AS production_dot,
       min(error_message) AS error_message
FROM rows GROUP BY 1, 2
"""

TIME_WINDOW_PLAN_SQL = """
WITH s AS (SELECT source_id, settling_lag_minutes FROM table_registry
           WHERE extraction_strategy = 'TIME_WINDOW' AND status = 'ACTIVE'),
     l AS (SELECT source_id, max(window_end) AS last_end FROM measure_prod GROUP BY 1),
     b AS (SELECT s.source_id, coalesce(l.last_end, TIMESTAMPTZ '2025-10-01 00:00:00+00') AS start_at,
                  TIMESTAMPTZ '2026-01-01 00:00:00+00' - s.settling_lag_minutes * INTERVAL 1 MINUTE AS limit_at
           FROM s LEFT JOIN l USING (source_id))
SELECT source_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end
FROM b, LATERAL (SELECT unnest(generate_series(start_at, limit_at - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ws)
"""

METRIC_REGISTRY_SQL = """
SELECT 'readings' AS metric, window_date, count(*)::DOUBLE AS value FROM measure_prod GROUP BY 2
UNION ALL
SELECT 'restated_share', window_date, (count(*) FILTER (WHERE restated) / count(*))::DOUBLE FROM measure_prod GROUP BY 2
UNION ALL
SELECT 'avg_confidence', window_date, avg(confidence)::DOUBLE FROM measure_prod GROUP BY 2
UNION ALL
SELECT 'peak_hour_measure', window_date, max(s)::DOUBLE
FROM (SELECT window_date, window_bucket, sum(measure) AS s FROM measure_prod GROUP BY 1, 2) GROUP BY 2
"""

FILE_PATH_PARSE_SQL = """
WITH p AS (SELECT *, regexp_matches(file_path, '^landing/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\\.([^./]+)$') AS ok,
                  regexp_extract(file_path, '^landing/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\\.([^./]+)$',
                                 ['slug', 'tbl', 'd', 'name', 'ext']) AS m
           FROM landed_files),
     q AS (SELECT *, lower(m.ext) AS e,
                  CASE lower(m.ext) WHEN 'csv' THEN 'CSV' WHEN 'jsonl' THEN 'JSON' WHEN 'json' THEN 'JSON'
                                    WHEN 'xml' THEN 'XML' ELSE 'TXT' END AS k FROM p)
SELECT file_id, CASE WHEN ok THEN m.slug END AS slug, CASE WHEN ok THEN m.tbl END AS "table",
       CASE WHEN ok THEN try_strptime(m.d, '%Y-%m-%d')::DATE END AS landed_on, CASE WHEN ok THEN m.name END AS name,
       CASE WHEN ok THEN e END AS ext, CASE WHEN ok THEN k END AS kind,
       coalesce(ok AND k = file_format AND m.tbl = table_name, false) AS consistent
FROM q
"""

LOAD_VERIFICATION_SQL = """
WITH f AS (SELECT file_id, file_format, row_count FROM landed_files WHERE processing_status = 'LOADED'),
     c AS (SELECT l.file_id, count(*) FILTER (WHERE
                CASE WHEN f.file_format IN ('CSV', 'TXT') THEN l.line <> '' AND l.line_no > 1
                     WHEN f.file_format = 'JSON' THEN l.line <> ''
                     WHEN f.file_format = 'XML' THEN starts_with(l.line, '<entry>') OR starts_with(l.line, '<row>')
                     ELSE false END) AS n
           FROM file_lines l JOIN f USING (file_id) GROUP BY 1)
SELECT f.file_id, f.file_format, f.row_count, coalesce(c.n, 0) AS data_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty'
            WHEN f.row_count IS NULL OR f.row_count <> coalesce(c.n, 0) THEN 'mismatch' ELSE 'verified' END AS verdict
FROM f LEFT JOIN c USING (file_id)
"""

RETENTION_CANDIDATES_SQL = """
SELECT file_id, file_path, processed_timestamp,
       floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - processed_timestamp) / 86400)::INT AS age_days
FROM landed_files
WHERE processing_status = 'LOADED' AND processed_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY
"""

RECENT_RUNS_SQL = f"""
WITH last AS (SELECT run_id, max(id) AS last_id FROM run_log GROUP BY run_id),
     rr AS ({RUN_ROLLUP_SQL})
SELECT (row_number() OVER (ORDER BY last.last_id DESC))::INTEGER AS rank, run_id, last.last_id, rr.status,
       rr.rows_to_production
FROM last JOIN rr USING (run_id)
QUALIFY rank <= 50
"""

STALE_RUN_RECONCILE_SQL = """
SELECT id, run_id, 'failed' AS status, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ended_at,
       CASE WHEN error_message IS NULL THEN '[reconciled: process exited mid-run]'
            ELSE error_message || ' [reconciled: process exited mid-run]' END AS error_message
FROM run_log
WHERE status = 'running' AND started_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 15 SECOND
"""

HEALTH_SUMMARY_SQL = """
SELECT source_id, table_name,
       max(status) FILTER (WHERE stage = 'EXTRACT') AS extract_status,
       max(status) FILTER (WHERE stage = 'STAGING') AS staging_status,
       max(status) FILTER (WHERE stage = 'PRODUCTION') AS production_status,
       max(status) FILTER (WHERE stage = 'BUSINESS') AS business_status,
       max(ended_at) AS last_run_end,
       sum(rows_to_production)::BIGINT AS rows_to_production, sum(rows_to_waiting)::BIGINT AS rows_to_waiting,
       sum(rows_quarantined)::BIGINT AS total_quarantined
FROM run_log
WHERE CAST(started_at AT TIME ZONE 'UTC' AS DATE) = DATE '2025-12-31'
GROUP BY source_id, table_name
"""

LOG_PAGE_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY created_at, wbatch_id) AS position, count(*) OVER () AS total
           FROM wbatch_log WHERE status = 'pending'),
     pg AS (SELECT greatest(ceil(count(*) / 50.0), 1)::BIGINT AS pages FROM wbatch_log WHERE status = 'pending'),
     cl AS (SELECT least(greatest(3, 1), pages) AS page, pages FROM pg)
SELECT position::BIGINT AS position, wbatch_id, table_name, existence_value, row_count::BIGINT AS row_count,
       created_at, total::BIGINT AS total, pages
FROM p, cl WHERE position BETWEEN (page - 1) * 50 + 1 AND page * 50
"""

REMOTE_COLUMN_TOKENS_SQL = """
WITH t AS (
  SELECT schema_name, table_name, column_name, ordinal, data_type,
         CASE lower(data_type)
              WHEN 'smallint' THEN 'int' WHEN 'integer' THEN 'int' WHEN 'bigint' THEN 'bigint'
              WHEN 'numeric' THEN 'numeric' WHEN 'decimal' THEN 'numeric' WHEN 'real' THEN 'numeric'
              WHEN 'double precision' THEN 'numeric' WHEN 'boolean' THEN 'boolean' WHEN 'date' THEN 'date'
              WHEN 'timestamp with time zone' THEN 'timestamptz' WHEN 'timestamp without time zone' THEN 'timestamptz'
              ELSE 'text' END AS token
  FROM remote_columns WHERE column_name IS NOT NULL)
SELECT *, token IN ('date', 'timestamptz') AS is_date FROM t
"""

FK_EDGES_SQL = """
SELECT schema_name, fk_name, table_name AS child, min(ref_table) AS parent,
       list(column_name ORDER BY ordinal) AS from_cols, list(ref_column ORDER BY ordinal) AS to_cols
FROM remote_columns
WHERE fk_name IS NOT NULL AND ref_schema = schema_name AND ref_table <> table_name
GROUP BY schema_name, table_name, fk_name
"""

FK_DEGREE_HUBS_SQL = f"""
WITH e AS ({FK_EDGES_SQL}),
     n AS (SELECT DISTINCT schema_name, table_name FROM remote_columns
           WHERE table_name IS NOT NULL
             AND NOT (schema_name LIKE 'pg\\_%' ESCAPE '\\' OR schema_name = 'information_schema')),
     ends AS (SELECT schema_name, child AS node FROM e UNION ALL SELECT schema_name, parent FROM e),
     deg AS (SELECT schema_name, node, count(*) AS degree FROM ends GROUP BY 1, 2),
     outs AS (SELECT schema_name, child AS node, list_sort(list(DISTINCT parent)) AS out_tables FROM e GROUP BY 1, 2),
     ins AS (SELECT schema_name, parent AS node, list_sort(list(DISTINCT child)) AS in_tables FROM e GROUP BY 1, 2),
     j AS (SELECT n.schema_name, n.table_name, coalesce(deg.degree, 0)::INTEGER AS degree,
                  coalesce(outs.out_tables, []::VARCHAR[]) AS out_tables, coalesce(ins.in_tables, []::VARCHAR[]) AS in_tables
           FROM n LEFT JOIN deg ON deg.schema_name = n.schema_name AND deg.node = n.table_name
                  LEFT JOIN outs ON outs.schema_name = n.schema_name AND outs.node = n.table_name
                  LEFT JOIN ins ON ins.schema_name = n.schema_name AND ins.node = n.table_name),
     top AS (SELECT schema_name, greatest(6, round(0.6 * max(degree))) AS cut FROM j GROUP BY 1)
SELECT j.*, j.degree >= top.cut AND j.degree > 1 AS hub FROM j JOIN top USING (schema_name)
"""

SLUG_NAMES_SQL = """
WITH t AS (SELECT DISTINCT table_name FROM remote_columns WHERE table_name IS NOT NULL),
     s AS (SELECT table_name, trim(regexp_replace(lower(trim(table_name)), '[^a-z0-9]+', '_', 'g'), '_') AS s0 FROM t),
     g AS (SELECT table_name,
                  CASE WHEN s0 = '' THEN NULL WHEN regexp_matches(s0, '^[0-9]') THEN '_' || s0 ELSE s0 END AS slug FROM s)
SELECT table_name, slug, 'staging.' || slug AS staging_name, 'production.' || slug AS production_name FROM g
"""

COMPACT_COUNTS_SQL = """
WITH r AS (
  SELECT id, rows_processed AS x, abs(rows_processed) AS a,
         CASE WHEN started_at IS NOT NULL
              THEN greatest(floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - started_at)), 0)::BIGINT END AS s
  FROM run_log WHERE rows_processed IS NOT NULL),
u AS (
  SELECT *, CASE WHEN a >= 1e12 THEN 1e12 WHEN a >= 1e9 THEN 1e9 WHEN a >= 1e6 THEN 1e6 ELSE 1e3 END AS unit,
            CASE WHEN a >= 1e12 THEN 'T' WHEN a >= 1e9 THEN 'B' WHEN a >= 1e6 THEN 'M' ELSE 'k' END AS suffix,
            CASE WHEN a >= 1e12 THEN NULL WHEN a >= 1e9 THEN 'T' WHEN a >= 1e6 THEN 'B' ELSE 'M' END AS up
  FROM r),
f AS (
  SELECT *, rtrim(rtrim(printf('%.2f', a / unit), '0'), '.') AS v FROM u)
SELECT id,
       CASE WHEN a < 1000 THEN x::VARCHAR
            ELSE (CASE WHEN x < 0 THEN '-' ELSE '' END)
                 || CASE WHEN v = '1000' AND up IS NOT NULL THEN '1' || up ELSE v || suffix END END AS label,
       CASE WHEN s IS NULL THEN '—'
            WHEN s < 3600 THEN (s // 60)::VARCHAR || 'm'
            WHEN s < 86400 THEN (s // 3600)::VARCHAR || 'h ' || ((s % 3600) // 60)::VARCHAR || 'm'
            ELSE (s // 86400)::VARCHAR || 'd ' || ((s % 86400) // 3600)::VARCHAR || 'h' END AS age
FROM f
"""


DECK_HEALTH_SQL = f"""
WITH ls AS ({LATEST_STAGE_STATE_SQL}), lo AS ({LAST_SUCCESS_SQL}), bl AS ({BACKLOG_BY_TABLE_SQL}),
     d AS (SELECT t.source_id, t.table_name, t.load_type,
                  coalesce(ls.extract_dot, 'idle') AS extract, coalesce(ls.production_dot, 'idle') AS production,
                  lo.last_ok, coalesce(bl.qtn_rows, 0)::BIGINT AS qtn_rows, coalesce(bl.wait_rows, 0)::BIGINT AS wait_rows
           FROM table_registry t
           LEFT JOIN ls ON ls.source_id = t.source_id AND ls.table_name = t.table_name
           LEFT JOIN lo ON lo.source_id = t.source_id AND lo.table_name = t.table_name
           LEFT JOIN bl ON bl.source_id = t.source_id AND bl.table_name = t.table_name)
SELECT source_id, table_name, load_type, extract,
       CASE WHEN extract IN ('ok', 'run', 'crit') THEN extract ELSE 'idle' END AS staging,
       production, last_ok, qtn_rows, wait_rows,
       CASE WHEN 'crit' IN (extract, production) THEN 'fail' WHEN 'run' IN (extract, production) THEN 'run' ELSE '' END
         AS row_state
FROM d
"""

LINEAGE_STATE_SQL = f"""
WITH rr AS ({RUN_ROLLUP_SQL}),
     newest AS (SELECT source_id, table_name, arg_max(run_id, id) AS run_id FROM run_log
                WHERE source_id IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT newest.source_id, newest.table_name, rr.extract_state, rr.transform_state, rr.rows_to_waiting,
                  rr.rows_quarantined
           FROM newest JOIN rr ON rr.run_id = newest.run_id),
     w AS (SELECT DISTINCT source_id, table_name FROM wbatch_log WHERE status = 'pending' AND row_count > 0),
     q AS (SELECT DISTINCT source_id, table_name FROM qbatch_log WHERE resolution_status = 'open' AND row_count > 0)
SELECT n.source_id, n.table_name, 'done' AS source,
       CASE extract_state WHEN 'success' THEN 'done' ELSE extract_state END AS extract,
       CASE extract_state WHEN 'success' THEN 'done' WHEN 'running' THEN 'running' END AS staging,
       CASE transform_state WHEN 'success' THEN 'done' ELSE transform_state END AS transform,
       CASE transform_state WHEN 'success' THEN 'done' WHEN 'running' THEN 'running' END AS production,
       CASE WHEN w.source_id IS NOT NULL OR coalesce(n.rows_to_waiting, 0) > 0 THEN 'done' END AS waiting,
       CASE WHEN q.source_id IS NOT NULL OR coalesce(n.rows_quarantined, 0) > 0 THEN 'done' END AS quarantine
FROM n
LEFT JOIN w ON w.source_id = n.source_id AND w.table_name = n.table_name
LEFT JOIN q ON q.source_id = n.source_id AND q.table_name = n.table_name
"""

QUALITY_SCORECARD_SQL = """
WITH p AS (SELECT source_id, sum(rows_processed) AS processed,
                  sum(coalesce(rows_to_production, 0) + coalesce(rows_to_waiting, 0)) AS passed
           FROM run_log WHERE stage = 'PRODUCTION' AND status = 'success' AND source_id IS NOT NULL GROUP BY 1),
     o AS (SELECT source_id, sum(row_count) AS open_rows, min(created_at) AS oldest FROM qbatch_log
           WHERE resolution_status = 'open' GROUP BY 1),
     c AS (SELECT source_id, substr(reason, strpos(reason, ':') + 1) AS col, sum(row_count) AS n FROM qbatch_log
           WHERE strpos(reason, ':') > 0 GROUP BY 1, 2),
     t AS (SELECT source_id, list(col ORDER BY n DESC, col)[1] AS top_column FROM c GROUP BY 1),
     ids AS (SELECT source_id FROM p UNION SELECT source_id FROM qbatch_log)
SELECT ids.source_id, p.processed::BIGINT AS processed,
       CASE WHEN p.processed <> 0 THEN round(p.passed * 100.0 / p.processed, 2)::DOUBLE END AS pass_pct,
       o.open_rows::BIGINT AS open_rows,
       (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - o.oldest) / 3600.0)::DECIMAL(12,2) AS oldest_open_hours,
       t.top_column
FROM ids LEFT JOIN p USING (source_id) LEFT JOIN o USING (source_id) LEFT JOIN t USING (source_id)
"""

ALERT_RULES_SQL = f"""
WITH ls AS ({LATEST_STAGE_STATE_SQL}), lo AS ({LAST_SUCCESS_SQL}),
     qr AS (SELECT * FROM ({QUARANTINE_RATE_DAILY_SQL}) WHERE run_date = DATE '2025-12-31'),
     wb AS (SELECT source_id, table_name, count(*) AS n FROM wbatch_log WHERE status = 'pending' GROUP BY 1, 2),
     t AS (SELECT r.source_id, r.table_name, r.max_delay_minutes,
                  CASE WHEN 'crit' IN (ls.extract_dot, ls.production_dot) THEN 1 ELSE 0 END AS failure,
                  lo.last_ok, qr.rate_pct, coalesce(wb.n, 0) AS waiting
           FROM table_registry r
           LEFT JOIN ls ON ls.source_id = r.source_id AND ls.table_name = r.table_name
           LEFT JOIN lo ON lo.source_id = r.source_id AND lo.table_name = r.table_name
           LEFT JOIN qr ON qr.source_id = r.source_id AND qr.table_name = r.table_name
           LEFT JOIN wb ON wb.source_id = r.source_id AND wb.table_name = r.table_name),
     a AS (
       SELECT source_id, table_name, 'FAILURE' AS alert_type, failure::DOUBLE AS value, 0.0 AS threshold, failure > 0 AS breach FROM t
       UNION ALL
       SELECT source_id, table_name, 'SLA_BREACH',
              floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - last_ok) / 60)::DOUBLE, max_delay_minutes::DOUBLE,
              last_ok IS NULL OR floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - last_ok) / 60) > max_delay_minutes
       FROM t WHERE max_delay_minutes IS NOT NULL
       UNION ALL
       SELECT source_id, table_name, 'QUARANTINE_SPIKE', rate_pct, 5.0, rate_pct > 5 FROM t WHERE rate_pct IS NOT NULL
       UNION ALL
       SELECT source_id, table_name, 'WAITING_BACKLOG', waiting::DOUBLE, 20.0, waiting > 20 FROM t)
SELECT source_id, table_name, alert_type, value, threshold FROM a WHERE breach
"""

SCHEMA_HISTORY_SQL = """
WITH c AS (SELECT source_id, table_name, schema_version, column_name, target_data_type, column_order FROM column_registry),
     vs AS (SELECT source_id, table_name, schema_version AS v, min(effective_from) AS eff FROM column_registry GROUP BY 1, 2, 3),
     p AS (SELECT *, lag(v) OVER (PARTITION BY source_id, table_name ORDER BY v) AS pv FROM vs),
     pairs AS (SELECT * FROM p WHERE pv IS NOT NULL),
     added AS (
       SELECT p.source_id, p.table_name, p.v, p.eff, n.column_name, n.column_order FROM pairs p
       JOIN c n ON n.source_id = p.source_id AND n.table_name = p.table_name AND n.schema_version = p.v
       WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.source_id = p.source_id AND o.table_name = p.table_name
                           AND o.schema_version = p.pv AND o.column_name = n.column_name)),
     removed AS (
       SELECT p.source_id, p.table_name, p.v, p.eff, o.column_name, o.column_order FROM pairs p
       JOIN c o ON o.source_id = p.source_id AND o.table_name = p.table_name AND o.schema_version = p.pv
       WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.source_id = p.source_id AND n.table_name = p.table_name
                           AND n.schema_version = p.v AND n.column_name = o.column_name)),
     renamed AS (
       SELECT a.source_id, a.table_name, a.v, a.eff, a.column_order, r.column_name AS old_name, a.column_name AS new_name
       FROM added a JOIN removed r ON r.source_id = a.source_id AND r.table_name = a.table_name AND r.v = a.v
                                   AND r.column_order = a.column_order),
     retyped AS (
       SELECT p.source_id, p.table_name, p.v, p.eff, n.column_order, o.target_data_type AS old_t, n.target_data_type AS new_t
       FROM pairs p
       JOIN c n ON n.source_id = p.source_id AND n.table_name = p.table_name AND n.schema_version = p.v
       JOIN c o ON o.source_id = p.source_id AND o.table_name = p.table_name AND o.schema_version = p.pv
                 AND o.column_name = n.column_name
       WHERE n.target_data_type IS DISTINCT FROM o.target_data_type)
SELECT source_id, table_name, v::INTEGER AS schema_version, 'RENAME' AS change_type, column_order, old_name AS old_value,
       new_name AS new_value, eff AS changed_on FROM renamed
UNION ALL
SELECT source_id, table_name, v::INTEGER, 'ADD', column_order, NULL, column_name, eff FROM added a
WHERE NOT EXISTS (SELECT 1 FROM renamed r WHERE r.source_id = a.source_id AND r.table_name = a.table_name AND r.v = a.v
                    AND r.column_order = a.column_order)
UNION ALL
SELECT source_id, table_name, v::INTEGER, 'REMOVE', column_order, column_name, NULL, eff FROM removed d
WHERE NOT EXISTS (SELECT 1 FROM renamed r WHERE r.source_id = d.source_id AND r.table_name = d.table_name AND r.v = d.v
                    AND r.column_order = d.column_order)
UNION ALL
SELECT source_id, table_name, v::INTEGER, 'TYPE_CHANGE', column_order, old_t, new_t, eff FROM retyped
"""

DEREGISTER_PLAN_SQL = """
WITH p AS (SELECT source_id, table_name FROM table_registry WHERE source_slug IN ('crm_legacy', 'ledger_drop')),
     n AS (SELECT 'landed_files' AS target, source_id, table_name, count(*) AS n FROM landed_files GROUP BY 2, 3
           UNION ALL SELECT 'qbatch_log', source_id, table_name, count(*) FROM qbatch_log GROUP BY 2, 3
           UNION ALL SELECT 'wbatch_log', source_id, table_name, count(*) FROM wbatch_log GROUP BY 2, 3
           UNION ALL SELECT 'table_registry', source_id, table_name, count(*) FROM table_registry GROUP BY 2, 3),
     t AS (SELECT * FROM (VALUES ('staging', TRUE), ('production', TRUE), ('quarantine', TRUE), ('waiting', TRUE),
                                 ('landed_files', FALSE), ('qbatch_log', FALSE), ('wbatch_log', FALSE),
                                 ('table_registry', FALSE)) v(target, layer))
SELECT p.source_id, p.table_name, t.target,
       CASE WHEN t.layer THEN NULL ELSE coalesce(n.n, 0) END::BIGINT AS rows
FROM p CROSS JOIN t
LEFT JOIN n ON n.target = t.target AND n.source_id = p.source_id AND n.table_name = p.table_name
"""

DECK_KPIS_SQL = f"""
WITH dh AS ({DECK_HEALTH_SQL}),
     k AS (SELECT count(*) AS total, count(*) FILTER (WHERE row_state = 'run') AS running,
                  count(*) FILTER (WHERE row_state = 'fail') AS failed FROM dh),
     a AS (SELECT count(*) AS active FROM table_registry WHERE status = 'ACTIVE'),
     w AS (SELECT count(*) AS pending, min(created_at) AS oldest FROM wbatch_log WHERE status = 'pending'),
     s AS (SELECT pending, floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - oldest))::BIGINT AS sec FROM w)
SELECT total, active, running, failed, greatest(total - running - failed, 0) AS idle, pending AS pending_batches,
       CASE WHEN sec IS NULL THEN '—'
            WHEN sec < 3600 THEN (sec // 60)::VARCHAR || 'm'
            WHEN sec < 86400 THEN (sec // 3600)::VARCHAR || 'h ' || ((sec % 3600) // 60)::VARCHAR || 'm'
            ELSE (sec // 86400)::VARCHAR || 'd ' || ((sec % 86400) // 3600)::VARCHAR || 'h' END AS oldest_wait_age
FROM k, a, s
"""

ALERT_FEED_SQL = f"""
WITH dh AS ({DECK_HEALTH_SQL}), ls AS ({LATEST_STAGE_STATE_SQL}),
     crit AS (SELECT 'crit' AS kind, 'Run failed — ' || dh.source_id || ' / ' || dh.table_name AS title,
                     coalesce(ls.error_message, 'no error message') || ' · no auto-retry — DE action required' AS meta
              FROM dh LEFT JOIN ls ON ls.source_id = dh.source_id AND ls.table_name = dh.table_name
              WHERE dh.row_state = 'fail'),
     q AS (SELECT source_id, table_name, sum(row_count) AS r, count(*) AS b FROM qbatch_log
           WHERE resolution_status = 'open' GROUP BY 1, 2),
     warn AS (SELECT 'warn' AS kind, 'Quarantine open — ' || source_id || ' / ' || table_name AS title,
                     r || ' row(s) held · ' || b || ' batch(es)' AS meta FROM q),
     w AS (SELECT source_id, table_name, count(*) AS n, min(created_at) AS o FROM wbatch_log
           WHERE status = 'pending' GROUP BY 1, 2),
     stale AS (SELECT sum(n)::BIGINT AS n, floor(epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00' - min(o)))::BIGINT AS sec
               FROM w WHERE o < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 24 HOUR),
     info AS (SELECT 'info' AS kind, 'Waiting backlog — ' || n || ' batch(es) pending > 24h' AS title,
                     'oldest ' || CASE WHEN sec < 3600 THEN (sec // 60)::VARCHAR || 'm'
                                       WHEN sec < 86400 THEN (sec // 3600)::VARCHAR || 'h ' || ((sec % 3600) // 60)::VARCHAR || 'm'
                                       ELSE (sec // 86400)::VARCHAR || 'd ' || ((sec % 86400) // 3600)::VARCHAR || 'h' END
                     || ' ago' AS meta
              FROM stale WHERE n IS NOT NULL),
     items AS (SELECT * FROM crit UNION ALL SELECT * FROM warn UNION ALL SELECT * FROM info)
SELECT * FROM items
UNION ALL
SELECT 'info', 'All clear', 'no failures · no open quarantine · no stale waiting batches'
WHERE NOT EXISTS (SELECT 1 FROM items)
"""

LEDGER_CURSOR_PULL_SQL = """
WITH r AS (SELECT * FROM ledger_prod WHERE load_timestamp > TIMESTAMPTZ '2025-12-20 00:00:00+00')
SELECT coalesce(entry_id::VARCHAR, '') AS entry_id, coalesce(account_ref, '') AS account_ref,
       coalesce(amount::VARCHAR, '') AS amount, coalesce(strftime(entry_date, '%Y-%m-%d'), '') AS entry_date,
       coalesce(status, '') AS status, coalesce(qty::VARCHAR, '') AS qty, coalesce(rate::VARCHAR, '') AS rate,
       load_timestamp, max(load_timestamp) OVER () AS new_mark
FROM r
"""

ENTITY_RECONCILIATION_SQL = """
WITH missing AS (
  SELECT source_id, entity_id, count(*) AS rows, min(window_date) AS first_date, max(window_date) AS last_date
  FROM measure_prod p
  WHERE NOT EXISTS (SELECT 1 FROM entity_registry e WHERE e.source_id = p.source_id AND e.entity_id = p.entity_id)
  GROUP BY source_id, entity_id
)
SELECT m.*, (SELECT min(e.entity_id) FROM entity_registry e
  WHERE e.source_id = m.source_id AND lower(trim(e.entity_id)) = lower(trim(m.entity_id))) AS registered_as
FROM missing m
"""

RETYPE_APPLY_SQL = """
SELECT entry_id, account_ref, amount, entry_date, status, qty::BIGINT AS qty, rate, load_date, restated FROM ledger_prod
"""

READ_ONLY_QUERY_SQL = """
WITH r AS (SELECT table_name, status, count(*) AS batches FROM wbatch_log GROUP BY table_name, status)
SELECT table_name, status, batches, (SELECT count(*) FROM r) > 1000 AS truncated
FROM r ORDER BY batches DESC, table_name, status LIMIT 1000
"""
