"""Reference SQL (DuckDB dialect) for the report jobs, over views named like the source tables.

Each statement states what a job returns in a second engine; the tests run both and compare.
Percentages rounded half up are computed in integers, ``(2000 * a + n) // (2 * n) / 10``, so
both engines round ties the same way.
"""

from __future__ import annotations

from aerolake.operators.enrichment import (
    _json_integral_sql, _json_string_sql, _latest_reply_sql, _valid_span_sql, feedback_classified_sql,
    tickets_structured_sql,
)
from aerolake.operators.silver import (
    EXPECTATION_REPORT_SQL, SILVER_BOOKINGS_SQL, SILVER_CUSTOMERS_SQL, SILVER_FLIGHTS_SQL,
)

AS_OF_SQL = "DATE '2026-06-01'"


def pct_sql(num: str, den: str, places: int = 1, scale: int = 100) -> str:
    """DuckDB text for ``scale * num / den`` rounded half up in integers."""
    f = 2 * scale * 10 ** places
    return (f"CAST(CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num}) * {f} + ({den})) // (2 * ({den}))) "
            f"/ {10 ** places}.0 END AS DOUBLE)")


SF = f"sf AS ({SILVER_FLIGHTS_SQL})"
SB = f"sb AS ({SILVER_BOOKINGS_SQL})"
SC = f"sc AS ({SILVER_CUSTOMERS_SQL})"
FC = f"fc AS ({feedback_classified_sql(SILVER_BOOKINGS_SQL)})"
TS = f"ts AS ({tickets_structured_sql()})"
KPIS = """kpis AS (SELECT flight_date, origin, destination, count(*) AS flights, sum(is_delayed_15) AS delayed_15plus,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status = 'COMPLETED' AND is_delayed_15 = 1) AS completed_delayed,
  count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
  FROM sf WHERE flight_date IS NOT NULL GROUP BY ALL)"""

SILVER_FLIGHTS = SILVER_FLIGHTS_SQL
SILVER_CUSTOMERS = SILVER_CUSTOMERS_SQL
SILVER_BOOKINGS = SILVER_BOOKINGS_SQL
EXPECTATION_REPORT = EXPECTATION_REPORT_SQL
FEEDBACK_CLASSIFIED = f"WITH {FC} SELECT * FROM fc"
TICKETS_STRUCTURED = f"WITH {TS} SELECT * FROM ts"

DAILY_ROUTE_KPIS = f"""WITH {SF}, {KPIS}
SELECT flight_date, origin, destination, CAST(flights AS BIGINT) flights, CAST(delayed_15plus AS BIGINT) delayed_15plus,
  CAST(completed AS BIGINT) completed, CAST(completed_delayed AS BIGINT) completed_delayed, CAST(cancelled AS BIGINT) cancelled FROM kpis"""

REVENUE_BY_CABIN = f"""WITH {SB}
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS month, cabin, CAST(sum(price_brl) AS DECIMAL(18,2)) AS revenue_brl
FROM sb GROUP BY ALL"""

ROUTE_DELAY_HEATMAP = f"""WITH {SF}, c AS (SELECT * FROM sf WHERE status = 'COMPLETED'),
top AS (SELECT origin, destination FROM c GROUP BY ALL ORDER BY count(*) DESC, origin, destination LIMIT 20)
SELECT origin || ' → ' || destination AS rota, dep_dow, {pct_sql('sum(is_delayed_15)', 'count(*)')} AS pct_atraso
FROM c JOIN top USING (origin, destination) WHERE dep_dow IS NOT NULL GROUP BY origin, destination, dep_dow"""

KPI_CARDS = f"""WITH {SF}, {SB}, {FC}, w AS (SELECT * FROM sf WHERE scheduled_departure >= TIMESTAMP '2026-05-01')
SELECT (SELECT CAST(count(*) AS BIGINT) FROM w) AS flights,
  (SELECT {pct_sql("count(*) FILTER (WHERE is_delayed_15 = 0)", "count(*)")} FROM w WHERE status = 'COMPLETED') AS on_time_pct,
  (SELECT CAST(sum(price_brl) AS DECIMAL(18,2)) FROM sb WHERE flight_id IN (SELECT flight_id FROM w)) AS revenue_brl,
  (SELECT CAST(count(*) AS BIGINT) FROM fc WHERE sentimento = 'negativo' AND severidade >= 4 AND booking_date >= DATE '2026-05-01') AS complaints"""

FLIGHTS_BY_REGION = f"""WITH {SF}, {KPIS}
SELECT a.region, CAST(sum(k.flights) AS BIGINT) AS flights FROM kpis k LEFT JOIN airports a ON a.airport_code = k.origin GROUP BY ALL"""

PUNCTUALITY_BY_REGION = f"""WITH {SF}
SELECT a.region, CAST(count(*) AS BIGINT) AS completed, CAST(count(*) FILTER (WHERE is_delayed_15 = 0) AS BIGINT) AS on_time,
  {pct_sql("count(*) FILTER (WHERE is_delayed_15 = 0)", "count(*)")} AS on_time_pct
FROM sf LEFT JOIN airports a ON a.airport_code = sf.origin WHERE sf.status = 'COMPLETED' GROUP BY a.region"""

REGION_FLOWS = f"""WITH {SF}
SELECT o.region AS origin_region, d.region AS dest_region, CAST(count(*) AS BIGINT) AS flights
FROM sf LEFT JOIN airports o ON o.airport_code = sf.origin LEFT JOIN airports d ON d.airport_code = sf.destination GROUP BY ALL"""

DELAY_HISTOGRAM = f"""WITH {SF}
SELECT CAST(delay_minutes // 15 * 15 AS INTEGER) AS bin_start, CAST(delay_minutes // 15 * 15 + 15 AS INTEGER) AS bin_end,
  CAST(count(*) AS BIGINT) AS flights FROM sf WHERE delay_minutes IS NOT NULL GROUP BY ALL"""

BUSIEST_ROUTES = f"""WITH {SF}, {KPIS}
SELECT CAST(row_number() OVER (ORDER BY voos DESC, origin, destination) AS INTEGER) AS rank, origin, destination, voos FROM (
  SELECT origin, destination, CAST(sum(flights) AS BIGINT) AS voos FROM kpis WHERE flight_date >= DATE '2026-05-01' GROUP BY ALL)
ORDER BY voos DESC, origin, destination LIMIT 10"""

WORST_ROUTES = f"""WITH {SF}, {KPIS}
SELECT CAST(row_number() OVER (ORDER BY pct_atraso DESC, origin, destination) AS INTEGER) AS rank, origin, destination, flights, pct_atraso FROM (
  SELECT origin, destination, CAST(sum(flights) AS BIGINT) AS flights, CAST(sum(delayed_15plus) / sum(flights) AS DOUBLE) AS pct_atraso
  FROM kpis GROUP BY ALL HAVING sum(flights) > 50)
ORDER BY pct_atraso DESC, origin, destination LIMIT 10"""

WORST_OF_BUSIEST = f"""WITH {SF}, {KPIS}, top AS (
  SELECT origin, destination, CAST(sum(flights) AS BIGINT) AS flights, sum(completed) AS c, sum(completed_delayed) AS l
  FROM kpis WHERE flight_date >= DATE '2026-05-02' GROUP BY ALL ORDER BY flights DESC, origin, destination LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY on_time_pct ASC NULLS LAST, origin, destination) AS INTEGER) AS rank, origin, destination, flights, on_time_pct
FROM (SELECT *, {pct_sql('c - l', 'c')} AS on_time_pct FROM top)"""

DASHBOARD_FILTER = f"""WITH {SF}, {SB}
SELECT flight_id, flight_date, origin, destination, status, delay_minutes, is_delayed_15 FROM sf
WHERE flight_date >= DATE '2026-05-01' AND flight_date < DATE '2026-06-01'
  AND flight_id IN (SELECT flight_id FROM sb WHERE cabin = 'Business')"""

ROUTE_OPERATIONS_BODY = f"""SELECT origin, destination, CAST(count(*) AS BIGINT) AS voos, {pct_sql('sum(is_delayed_15)', 'count(*)')} AS pct_atraso,
  {pct_sql('sum(delay_minutes)', 'count(delay_minutes)', 1, 1)} AS atraso_medio_min, CAST(sum(is_cancelled) AS BIGINT) AS cancelamentos
FROM sf WHERE scheduled_departure >= TIMESTAMP '2026-03-01' GROUP BY ALL"""
ROUTE_OPERATIONS = f"WITH {SF} {ROUTE_OPERATIONS_BODY}"

ROUTE_REVENUE_BODY = f"""WITH g AS (
  SELECT f.origin, f.destination, b.cabin, CAST(count(*) AS BIGINT) AS reservas, CAST(sum(b.price_brl) AS DECIMAL(18,2)) AS receita_brl,
    sum(b.price_brl) AS s, count(b.price_brl) AS n
  FROM sb b JOIN sf f ON f.flight_id = b.flight_id WHERE f.scheduled_departure >= TIMESTAMP '2026-03-01' GROUP BY ALL)
SELECT origin, destination, cabin,
  CAST(row_number() OVER (PARTITION BY origin, destination ORDER BY receita_brl DESC NULLS LAST, cabin) AS INTEGER) AS rank,
  reservas, receita_brl,
  CAST(CASE WHEN n > 0 THEN CAST(sign(s) * ((abs(CAST(s * 100 AS BIGINT)) * 2 + n) // (2 * n)) AS DECIMAL(20,0)) / 100 END AS DECIMAL(18,2)) AS ticket_medio
FROM g"""
ROUTE_REVENUE = f"WITH {SF}, {SB}, rr AS ({ROUTE_REVENUE_BODY}) SELECT * FROM rr"

ROUTE_FLEET = f"""WITH {SF}
SELECT f.origin, f.destination, a.model, CAST(count(DISTINCT f.flight_id) AS BIGINT) AS voos
FROM sf f JOIN aircraft a ON a.tail_number = f.tail_number GROUP BY ALL"""

ROUTE_DELAY_REASONS_BODY = f"""SELECT origin, destination, CAST(rank AS INTEGER) AS rank, delay_reason, qtd FROM (
  SELECT origin, destination, delay_reason, CAST(count(*) AS BIGINT) AS qtd,
    row_number() OVER (PARTITION BY origin, destination ORDER BY count(*) DESC, delay_reason) AS rank
  FROM sf WHERE scheduled_departure >= TIMESTAMP '2026-03-01' AND delay_reason IS NOT NULL AND delay_reason <> 'none'
  GROUP BY origin, destination, delay_reason)
WHERE rank <= 5"""
ROUTE_DELAY_REASONS = f"WITH {SF} {ROUTE_DELAY_REASONS_BODY}"

ROUTE_COMPLAINTS = f"""WITH {SF}, {FC}
SELECT origin, destination, CAST(rank AS INTEGER) AS rank, categoria, qtd, sev FROM (
  SELECT f.origin, f.destination, c.categoria, CAST(count(*) AS BIGINT) AS qtd,
    {pct_sql('sum(c.severidade)', 'count(c.severidade)', 1, 1)} AS sev,
    row_number() OVER (PARTITION BY f.origin, f.destination ORDER BY count(*) DESC, c.categoria ASC NULLS LAST) AS rank
  FROM fc c JOIN sf f ON f.flight_id = c.flight_id
  WHERE c.sentimento = 'negativo' AND c.booking_date >= DATE '2026-03-01' GROUP BY f.origin, f.destination, c.categoria)
WHERE rank <= 5"""

BOOKINGS_WITH_FLIGHT = f"""WITH {SF}, {SB}
SELECT b.booking_id, b.flight_id, b.customer_id, b.booking_date, b.cabin, b.price_brl,
  f.origin, f.destination, f.scheduled_departure, f.status, f.delay_minutes
FROM sb b JOIN sf f ON f.flight_id = b.flight_id"""

FLIGHT_STATUS = f"""WITH {SF}, r AS (SELECT DISTINCT flight_id FROM bookings WHERE flight_id IS NOT NULL)
SELECT r.flight_id, f.flight_id IS NOT NULL AS found, f.flight_number, f.origin, f.destination, f.status,
  f.scheduled_departure, f.actual_departure, f.delay_minutes, f.delay_reason, f.tail_number
FROM r LEFT JOIN sf f ON f.flight_id = r.flight_id"""

CUSTOMER_LOYALTY = f"""WITH {SC}, {SB}, r AS (SELECT DISTINCT customer_id FROM support_tickets WHERE customer_id IS NOT NULL),
h AS (SELECT customer_id, count(*) AS n, sum(price_brl) AS total FROM sb WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT r.customer_id, c.customer_id IS NOT NULL AS found, c.name, c.loyalty_tier, c.home_state, c.signup_date,
  CAST(coalesce(h.n, 0) AS BIGINT) AS bookings_total, CAST(h.total AS DECIMAL(18,2)) AS total_brl
FROM r LEFT JOIN sc c ON c.customer_id = r.customer_id LEFT JOIN h ON h.customer_id = r.customer_id"""

INTENT_BY_BRAND = f"WITH {TS} SELECT marca, intent, CAST(count(*) AS BIGINT) AS tickets FROM ts GROUP BY ALL"

SENTIMENT_BY_BRAND = f"""WITH {TS}
SELECT marca, sentimento, CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) / sum(count(*)) OVER (PARTITION BY marca) AS DOUBLE) AS share
FROM ts GROUP BY marca, sentimento"""

TOP_INTENTS = f"""WITH {TS}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, intent ASC NULLS LAST) AS INTEGER) AS rank, intent, CAST(count(*) AS BIGINT) AS tickets
FROM ts GROUP BY intent ORDER BY count(*) DESC, intent ASC NULLS LAST LIMIT 10"""

URGENT_TICKETS = f"""WITH {TS}
SELECT ticket_id, received_at, marca, canal, intent, urgencia, resumo_pt FROM ts WHERE urgencia IN ('alta', 'critica')"""

COMPLAINT_CATEGORIES = f"""WITH {FC}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, categoria ASC NULLS LAST) AS INTEGER) AS rank, categoria,
  CAST(count(*) AS BIGINT) AS qtd, CAST(avg(severidade) AS DOUBLE) AS sev_media
FROM fc WHERE sentimento = 'negativo' GROUP BY categoria"""

PII_SAFE_TICKETS = r"""
SELECT ticket_id, received_at, marca, canal, customer_id,
  regexp_replace(regexp_replace(mensagem, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z]', '[email]', 'g'),
                 '(^|[^0-9])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}([^0-9]|$)', '\1[cpf]\2', 'g') AS mensagem_masked
FROM (SELECT DISTINCT * FROM support_tickets)"""

# --- CX console -------------------------------------------------------------------------------
TIER_RANK_SQL = "CASE loyalty_tier WHEN 'Diamond' THEN 1 WHEN 'Gold' THEN 2 WHEN 'Silver' THEN 3 ELSE 4 END"
STATUS_RANK_SQL = "CASE status WHEN 'pendente' THEN 1 WHEN 'in_progress' THEN 2 WHEN 'resolvido' THEN 3 ELSE 4 END"

CTX = f"""ctx AS (SELECT c.booking_id, c.flight_id, c.customer_id, c.booking_date, c.cabin, c.feedback_text, c.sentimento,
  c.categoria, c.severidade, p.name AS cliente, p.loyalty_tier, f.flight_number, f.origin, f.destination,
  f.scheduled_departure, f.delay_minutes, f.status, f.delay_reason
  FROM fc c LEFT JOIN sc p ON p.customer_id = c.customer_id LEFT JOIN sf f ON f.flight_id = c.flight_id)"""

FEEDBACK_CONTEXT = f"WITH {SF}, {SC}, {FC}, {CTX} SELECT * FROM ctx"

FEEDBACK_TRIAGE = f"""WITH {SF}, {SC}, {FC}, {CTX}
SELECT CAST(row_number() OVER (ORDER BY {TIER_RANK_SQL}, severidade DESC, booking_date DESC, booking_id, flight_id) AS INTEGER) AS position,
  booking_id, flight_id, customer_id, booking_date, categoria, severidade, feedback_text, cliente, loyalty_tier,
  flight_number, origin, destination, delay_minutes, status
FROM ctx WHERE sentimento = 'negativo' AND severidade >= 4 AND booking_date >= DATE '2026-05-25'
ORDER BY {TIER_RANK_SQL}, severidade DESC, booking_date DESC, booking_id, flight_id LIMIT 10"""

ACTIONS = """act AS (SELECT booking_id, responder, message AS response_text, status, received_at AS responded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY batch_id DESC, coalesce(edit_seq, -1) DESC, received_at DESC, request_id DESC) AS rn
  FROM cx_requests WHERE tool = 'save_action' AND booking_id IS NOT NULL) WHERE rn = 1)"""

UPSERT_ACTIONS = f"WITH {ACTIONS} SELECT * FROM act"

WL = f"""wl AS (SELECT c.booking_id, c.flight_id, c.booking_date, c.cabin, p.name AS cliente, p.loyalty_tier, c.categoria,
  c.severidade, c.feedback_text, a.response_text, coalesce(a.status, 'pendente') AS status
  FROM fc c LEFT JOIN sc p ON p.customer_id = c.customer_id LEFT JOIN act a ON a.booking_id = c.booking_id
  WHERE c.sentimento = 'negativo' AND c.booking_date >= DATE '2026-05-02' AND c.severidade >= 1)"""

CX_WORKLIST = f"""WITH {SC}, {FC}, {ACTIONS}, {WL}
SELECT CAST(row_number() OVER (ORDER BY {STATUS_RANK_SQL}, {TIER_RANK_SQL}, severidade DESC, booking_id) AS INTEGER) AS position, *
FROM wl"""

CX_KPIS = f"""WITH {SC}, {FC}, {ACTIONS}, {WL}
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE status = 'pendente') AS BIGINT) AS pendentes,
  CAST(avg(severidade) AS DOUBLE) AS sev_media FROM wl"""

_DIMS = {
    "categoria": "categoria", "severidade": "CAST(severidade AS VARCHAR)", "tier": "loyalty_tier", "cabin": "cabin",
    "status": "status", "mes": "strftime(booking_date, '%Y-%m')", "dia_semana": "CAST(dayofweek(booking_date) + 1 AS VARCHAR)",
    "regiao_orig": "regiao_orig", "regiao_dest": "regiao_dest",
}
_DIM_UNION = "\n  UNION ALL ".join(
    f"SELECT '{d}' AS dim, {e} AS dim_value, count(*)::DOUBLE AS c, avg(severidade)::DOUBLE AS a, "
    f"(count(*) FILTER (WHERE status = 'pendente'))::DOUBLE AS p FROM rows GROUP BY ALL" for d, e in _DIMS.items())

CX_AGGREGATE = f"""WITH {SF}, {SC}, {FC}, {ACTIONS}, {WL},
fr AS (SELECT flight_id, origin, destination FROM (SELECT flight_id, origin, destination,
  row_number() OVER (PARTITION BY flight_id ORDER BY origin, destination) AS rn FROM sf) WHERE rn = 1),
rows AS (SELECT wl.*, o.region AS regiao_orig, d.region AS regiao_dest FROM wl LEFT JOIN fr ON fr.flight_id = wl.flight_id
  LEFT JOIN airports o ON o.airport_code = fr.origin LEFT JOIN airports d ON d.airport_code = fr.destination),
g AS ({_DIM_UNION}),
m AS (SELECT dim, 'count' AS metric, dim_value, c AS value FROM g UNION ALL SELECT dim, 'avg_sev', dim_value, a FROM g
  UNION ALL SELECT dim, 'pendentes', dim_value, p FROM g)
SELECT dim, metric, CAST(rank AS INTEGER) AS rank, dim_value, value FROM (
  SELECT *, row_number() OVER (PARTITION BY dim, metric ORDER BY value DESC NULLS LAST, dim_value ASC NULLS LAST) AS rank FROM m)
WHERE rank <= 30"""

PREPARE = r"""prep AS (SELECT request_id, batch_id, booking_id, channel, ok,
  CASE WHEN booking_id IS NULL THEN 'missing booking_id' WHEN message IS NULL THEN 'missing message'
       WHEN channel IS NULL OR channel NOT IN ('whatsapp', 'email', 'sms', 'push') THEN 'unsupported channel: ' || coalesce(channel, 'NULL')
       WHEN channel = 'sms' AND length(message) > 320 THEN 'sms longer than 320 characters' END AS error,
  CASE WHEN ok THEN 'NTF-' || sha256(CAST(booking_id AS VARCHAR) || '|' || channel || '|' || message) END AS notification_id,
  CASE WHEN ok THEN CASE WHEN length(message) <= 120 THEN message ELSE substring(message, 1, 120) || '…' END END AS message_preview,
  received_at
  FROM (SELECT *, coalesce(booking_id IS NOT NULL AND message IS NOT NULL AND channel IN ('whatsapp', 'email', 'sms', 'push')
        AND NOT (channel = 'sms' AND length(message) > 320), false) AS ok
        FROM cx_requests WHERE tool = 'notify_passenger'))"""

PREPARE_NOTIFICATIONS = f"""WITH {PREPARE}
SELECT request_id, batch_id, booking_id, channel, ok, error, notification_id, message_preview FROM prep"""

RECORD_NOTIFICATIONS = f"""WITH {PREPARE}
SELECT notification_id, booking_id, channel, message_preview, received_at AS sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY notification_id ORDER BY batch_id, received_at, request_id) AS rn FROM prep WHERE ok)
WHERE rn = 1"""

# --- landing area ------------------------------------------------------------------------------
LANDING_INVENTORY = r"""WITH f AS (
  SELECT CASE WHEN contains(n, '.') THEN lower(regexp_extract(n, '[^.]*$')) ELSE '' END AS ext, length AS bytes
  FROM (SELECT regexp_extract(path, '[^/]*$') AS n, length FROM landed_files)),
e AS (SELECT ext, count(*) AS files, sum(bytes) AS tb FROM f GROUP BY ext),
r AS (SELECT * FROM (VALUES ('csv', 7), ('pdf', 1), ('jpg', 8)) t(ext, minimum))
SELECT coalesce(e.ext, r.ext) AS ext, CAST(coalesce(files, 0) AS BIGINT) AS files, CAST(coalesce(tb, 0) AS BIGINT) AS total_bytes,
  CAST(coalesce(minimum, 0) AS INTEGER) AS minimum, coalesce(files, 0) >= coalesce(minimum, 0) AS ok
FROM e FULL JOIN r ON e.ext = r.ext"""

CLAIM_IDS = r"""SELECT path, regexp_extract(path, 'claim_([^.]+)\.jpg$', 1) AS claim_id, length
FROM landed_files WHERE contains(path, '/claims/')"""

_CLAIM_REPLY = f"(SELECT subject, {_valid_span_sql('raw_text')} AS j FROM {_latest_reply_sql('claims', 'subject_path')})"

CLAIMS_BY_SEVERITY = f"""WITH c AS ({CLAIM_IDS}), r AS (
  SELECT c.path, c.claim_id,
    {_json_string_sql('j', 'tipo_dano')} AS tipo_dano,
    {_json_integral_sql('j', 'severidade')} AS severidade,
    {_json_string_sql('j', 'descricao_pt')} AS descricao,
    CASE WHEN json_type(j, '$.requer_reembolso') = 'BOOLEAN' THEN CAST(json_extract(j, '$.requer_reembolso') AS BOOLEAN) END AS reembolso,
    CASE WHEN json_type(j, '$.objetos_visiveis') = 'ARRAY' THEN CAST(json_extract(j, '$.objetos_visiveis') AS VARCHAR) END AS objetos
  FROM c LEFT JOIN {_CLAIM_REPLY} x ON x.subject = c.path)
SELECT CAST(row_number() OVER (ORDER BY severidade DESC NULLS LAST, claim_id, path) AS INTEGER) AS rank, * FROM r"""

EXTRACT_INVOICES = r"""WITH t AS (SELECT path, decode(content) AS t FROM landed_files WHERE contains(path, '/invoices/') AND suffix(path, '.txt')),
v AS (SELECT path,
  trim(regexp_extract(t, '(?:\A|[\r\n])Hóspede:([^\r\n]*)', 1), E' \t') AS guest,
  trim(regexp_extract(t, '(?:\A|[\r\n])Entrada:([^\r\n]*)', 1), E' \t') AS entrada,
  trim(regexp_extract(t, '(?:\A|[\r\n])Saída:([^\r\n]*)', 1), E' \t') AS saida,
  trim(regexp_extract(t, '(?:\A|[\r\n])Total:[ \t]*R\$([^\r\n]*)', 1), E' \t') AS total
  FROM t),
d AS (SELECT path, nullif(guest, '') AS guest,
  CASE WHEN regexp_full_match(entrada, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(entrada AS DATE) END AS check_in,
  CASE WHEN regexp_full_match(saida, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(saida AS DATE) END AS check_out,
  CASE WHEN regexp_full_match(total, '([0-9]{1,3}([.][0-9]{3})+|[0-9]+),[0-9]{2}')
    THEN TRY_CAST(replace(replace(total, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS total_brl FROM v)
SELECT path, guest, check_in, check_out, CAST(check_out - check_in AS INTEGER) AS nights, total_brl FROM d"""

# --- ticket search (brute force over every pair; a statement of the result, not a plan) ----------
IDX = """idx AS (SELECT t.*, v.model, v.embedding FROM (SELECT DISTINCT * FROM support_tickets) t JOIN (
  SELECT ticket_id, model, embedding FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY embedded_at DESC, model DESC) AS rn
  FROM ticket_vectors) WHERE rn = 1) v USING (ticket_id))"""

SCORES = """q AS (SELECT request_id, CAST(embedding AS DOUBLE[]) AS e, num_results AS k, urgencia_min FROM search_requests
  WHERE list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
iv AS (SELECT *, CAST(embedding AS DOUBLE[]) AS e FROM idx WHERE list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
s AS (SELECT q.request_id, q.k, q.urgencia_min, iv.ticket_id, iv.marca, iv.canal, iv.received_at, iv.mensagem,
  list_dot_product(iv.e, q.e) / (sqrt(list_dot_product(iv.e, iv.e)) * sqrt(list_dot_product(q.e, q.e))) AS search_score
  FROM q, iv),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY round(search_score, 12) DESC, ticket_id,
  marca NULLS FIRST, canal NULLS FIRST, received_at NULLS FIRST, mensagem NULLS FIRST) AS INTEGER) AS rank FROM s)"""

BUILD_TICKET_INDEX = f"WITH {IDX} SELECT * FROM idx"

SIMILARITY_SEARCH = f"""WITH {IDX}, {SCORES}
SELECT request_id, rank, ticket_id, search_score FROM ranked WHERE rank <= k"""

FIRST_ANALYSIS = """fa AS (SELECT ticket_id, intent, urgencia, resumo_pt FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY received_at, mensagem, intent NULLS FIRST, urgencia NULLS FIRST, resumo_pt NULLS FIRST) AS rn
  FROM ts) WHERE rn = 1)"""

HYBRID_SEARCH = f"""WITH {IDX}, {SCORES}, {TS}, {FIRST_ANALYSIS}
SELECT r.request_id, r.rank, r.ticket_id, r.search_score, fa.urgencia FROM ranked r JOIN fa USING (ticket_id)
WHERE r.rank <= 20 AND fa.urgencia IN ('alta', 'critica')"""

URGENCY_RANK_SQL = "CASE {c} WHEN 'critica' THEN 4 WHEN 'alta' THEN 3 WHEN 'media' THEN 2 ELSE 1 END"

SIMILAR_TICKETS = f"""WITH {IDX}, {SCORES}, {TS}, {FIRST_ANALYSIS}
SELECT r.request_id, r.rank, r.ticket_id, r.search_score, r.marca, r.canal, r.received_at, r.mensagem, fa.intent, fa.urgencia, fa.resumo_pt
FROM ranked r LEFT JOIN fa USING (ticket_id)
WHERE r.rank <= r.k AND {URGENCY_RANK_SQL.format(c='fa.urgencia')} >= {URGENCY_RANK_SQL.format(c='r.urgencia_min')}"""

# --- delay classifier ------------------------------------------------------------------------
FEAT = """feat AS (SELECT f.flight_id, f.origin, f.destination, o.region AS origin_region, d.region AS dest_region,
  a.model, a.seats, a.year_in_service, f.distance_km, f.dep_hour, f.dep_dow, f.is_delayed_15 AS label
  FROM sf f LEFT JOIN aircraft a ON a.tail_number = f.tail_number LEFT JOIN airports o ON o.airport_code = f.origin
  LEFT JOIN airports d ON d.airport_code = f.destination WHERE f.status = 'COMPLETED')"""
COMPLETE = """full_rows AS (SELECT * FROM feat WHERE flight_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
  AND origin_region IS NOT NULL AND dest_region IS NOT NULL AND model IS NOT NULL AND seats IS NOT NULL
  AND year_in_service IS NOT NULL AND distance_km IS NOT NULL AND dep_hour IS NOT NULL AND dep_dow IS NOT NULL AND label IS NOT NULL)"""

DELAY_FEATURES = f"WITH {SF}, {FEAT} SELECT * FROM feat"

ENCODE_FEATURES = f"""WITH {SF}, {FEAT}, {COMPLETE}, v AS (
  SELECT 'origin' AS feature, origin AS value FROM full_rows UNION ALL SELECT 'destination', destination FROM full_rows
  UNION ALL SELECT 'origin_region', origin_region FROM full_rows UNION ALL SELECT 'dest_region', dest_region FROM full_rows
  UNION ALL SELECT 'model', model FROM full_rows)
SELECT feature, value, CAST(count(*) AS BIGINT) AS rows, count(*) < 5 AS pooled FROM v GROUP BY ALL"""

BALANCED_WEIGHTS = f"""WITH {SF}, {FEAT}, {COMPLETE}, c AS (SELECT label, count(*) AS rows FROM full_rows GROUP BY label)
SELECT CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM full_rows) / ((SELECT count(*) FROM c) * rows) AS DOUBLE) AS weight FROM c"""

ROC_AUC = f"""WITH {SF}, {FEAT}, {COMPLETE}, r AS (SELECT dep_hour / 23.0 AS score, label FROM full_rows),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM r GROUP BY score),
c AS (SELECT *, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS DOUBLE) AS auc,
  CAST(coalesce(sum(p), 0) AS BIGINT) AS positives, CAST(coalesce(sum(n), 0) AS BIGINT) AS negatives FROM c"""

F1_AT_THRESHOLD = f"""WITH {SF}, {FEAT}, {COMPLETE}, r AS (SELECT dep_hour / 23.0 >= 0.5 AS pred, label FROM full_rows),
c AS (SELECT count(*) FILTER (WHERE pred AND label = 1) AS tp, count(*) FILTER (WHERE pred AND label = 0) AS fp,
  count(*) FILTER (WHERE NOT pred AND label = 1) AS fn FROM r)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS DOUBLE) AS f1 FROM c"""

# --- whole-layer builds (row counts of the tables they write) ------------------------------------
BRONZE_INGEST = """SELECT * FROM (VALUES
  ('airports', (SELECT count(*) FROM airports)), ('aircraft', (SELECT count(*) FROM aircraft)),
  ('maintenance', (SELECT count(*) FROM maintenance)), ('customers', (SELECT count(*) FROM customers)),
  ('flights', (SELECT count(*) FROM flights)), ('bookings', (SELECT count(*) FROM bookings)),
  ('support_tickets', (SELECT count(*) FROM support_tickets))) t(source, rows_written)"""

SILVER_BUILD = f"""WITH {SF}, {SB}, {SC}
SELECT 'silver_flights' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sf
UNION ALL SELECT 'silver_customers', count(*) FROM sc
UNION ALL SELECT 'silver_bookings', count(*) FROM sb
UNION ALL SELECT 'silver_airports', count(*) FROM (SELECT DISTINCT * FROM airports)
UNION ALL SELECT 'silver_aircraft', count(*) FROM (SELECT DISTINCT * FROM aircraft)
UNION ALL SELECT 'silver_maintenance', count(*) FROM (SELECT DISTINCT * FROM maintenance)
UNION ALL SELECT 'silver_support_tickets', count(*) FROM (SELECT DISTINCT * FROM support_tickets)"""

GOLD_BUILD = f"""WITH {SF}, {SB}, {FC}, {TS}, {KPIS}
SELECT 'gold_daily_route_kpis' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM kpis
UNION ALL SELECT 'gold_revenue_by_cabin', count(*) FROM (SELECT DISTINCT date_trunc('month', booking_date), cabin FROM sb)
UNION ALL SELECT 'gold_feedback_classified', count(*) FROM fc
UNION ALL SELECT 'gold_tickets_structured', count(*) FROM ts"""

FLEET_MAINTENANCE = f"""WITH {SF},
u AS (SELECT a.model, count(*) AS events, sum(CASE WHEN m.hours >= 0 THEN m.hours END) AS h, sum(CAST(m.cost_brl AS DECIMAL(18,2))) AS c
  FROM maintenance m LEFT JOIN aircraft a ON a.tail_number = m.tail_number GROUP BY a.model),
f AS (SELECT a.model, count(*) AS flown FROM sf JOIN aircraft a ON a.tail_number = sf.tail_number WHERE sf.status = 'COMPLETED' GROUP BY a.model)
SELECT u.model, CAST(u.events AS BIGINT) AS events, CAST(u.h AS DOUBLE) AS maintenance_hours,
  CAST(u.c AS DECIMAL(18,2)) AS maintenance_cost_brl, CAST(coalesce(f.flown, 0) AS BIGINT) AS completed_flights,
  CAST(CASE WHEN f.flown > 0 THEN u.c / f.flown END AS DECIMAL(18,2)) AS cost_per_flight_brl
FROM u LEFT JOIN f ON u.model IS NOT DISTINCT FROM f.model"""

# The route report's columns with a fixed meaning (the cabin mix, complaint and fleet texts are free-form).
ROUTE_REPORT_FIXED_COLUMNS = f"""WITH {SF}, {SB}, routes AS (SELECT DISTINCT origin, destination FROM sf),
ops AS ({ROUTE_OPERATIONS_BODY}),
rev AS (SELECT origin, destination, CAST(sum(receita_brl) AS DECIMAL(18,2)) AS total FROM ({ROUTE_REVENUE_BODY}) GROUP BY ALL),
rsn AS ({ROUTE_DELAY_REASONS_BODY}),
mot AS (SELECT origin, destination, string_agg(delay_reason, ', ' ORDER BY rank) AS top_motivos,
  max(CASE WHEN rank = 1 THEN delay_reason END) AS top1 FROM rsn GROUP BY ALL)
SELECT r.origin, r.destination, ops.voos IS NOT NULL AS operated, CAST(coalesce(ops.voos, 0) AS BIGINT) AS voos,
  CAST(coalesce(ops.cancelamentos, 0) AS BIGINT) AS cancelamentos, round(100 - ops.pct_atraso, 1) AS pontualidade_pct,
  CASE WHEN ops.voos IS NOT NULL THEN rev.total END AS receita_total_brl,
  CASE WHEN ops.voos IS NOT NULL AND rev.total IS NOT NULL THEN 'R$ ' || translate(format('{{:,.2f}}', rev.total), ',.', '.,') END AS receita_fmt,
  CASE WHEN ops.voos IS NOT NULL THEN mot.top_motivos END AS top_motivos,
  CASE WHEN ops.voos IS NOT NULL THEN ops.pct_atraso > 25 AND coalesce(mot.top1 = 'atc', false) END AS escalar
FROM routes r LEFT JOIN ops USING (origin, destination) LEFT JOIN rev USING (origin, destination)
LEFT JOIN mot USING (origin, destination)"""

DELAY_REASON_TREND = f"""WITH {SF}
SELECT CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, a.region, delay_reason, CAST(count(*) AS BIGINT) AS flights
FROM sf LEFT JOIN airports a ON a.airport_code = sf.origin
WHERE scheduled_departure IS NOT NULL AND delay_reason <> 'none' GROUP BY ALL"""

FEEDBACK_BY_CHANNEL = f"""WITH {FC}, said AS (SELECT DISTINCT booking_id, feedback_text, sentimento FROM fc)
SELECT channel, cabin, count(*) AS feedbacks, count(*) FILTER (WHERE sentimento = 'negativo') AS negativos,
  count(*) FILTER (WHERE sentimento = 'negativo') / count(*) AS share
FROM (SELECT DISTINCT * FROM bookings) JOIN said USING (booking_id, feedback_text) GROUP BY ALL"""

TICKET_RESPONSE_TIME = """WITH t AS (SELECT *, (SELECT min(acted_at) FROM ticket_actions a
  WHERE a.ticket_id = d.ticket_id AND a.acted_at >= d.received_at) AS acted_at FROM (SELECT DISTINCT * FROM support_tickets) d)
SELECT marca, canal, count(*) AS tickets, count(acted_at) AS answered,
  avg(date_diff('microsecond', received_at, acted_at) / 3.6e9) AS mean_hours FROM t GROUP BY ALL"""
