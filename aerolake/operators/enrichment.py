"""Gold tables that carry model output: classified feedback and structured tickets.

Model calls are logged in ``model_replies`` (one row per call, failures and retries included).
A subject's reply is its newest call with text; the JSON object is validated and read field by
field with type checks, so noisy answers give NULL fields instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import is_blank
from aerolake.functions.model_json import (
    integral_field, latest_replies, number_field, string_array_field, string_field, with_parsed_object,
)

TICKET_COLUMNS = ["ticket_id", "received_at", "marca", "canal", "customer_id", "mensagem"]
FEEDBACK_COLUMNS = ["booking_id", "flight_id", "customer_id", "booking_date", "cabin", "feedback_text"]
#: Keys of a structured ticket analysis.
TICKET_STRING_KEYS = ["intent", "urgencia", "sentimento", "destino", "resumo_pt", "tipo_viagem"]


def feedback_with_replies(feedback_rows: DataFrame, replies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Attach the newest feedback reply per booking and read sentiment, category and severity.

    Columns named in ``keep`` are carried along.
    """
    latest = latest_replies(replies, "feedback").withColumnRenamed("subject_id", "booking_id")
    joined = with_parsed_object(feedback_rows.join(latest, "booking_id", "left"), "raw_text")
    v = F.col("_v")
    return joined.select(
        *FEEDBACK_COLUMNS,
        string_field(v, "sentimento").alias("sentimento"),
        string_field(v, "categoria").alias("categoria"),
        integral_field(v, "severidade", 1, 5).alias("severidade"),
        *keep,
    )


def feedback_classified(bookings: DataFrame, replies: DataFrame) -> DataFrame:
    """Silver bookings with non-blank feedback, classified from the logged model replies."""
    with_text = bookings.filter(~is_blank("feedback_text")).select(*FEEDBACK_COLUMNS)
    return feedback_with_replies(with_text, replies)


def feedback_by_channel(bookings: DataFrame, replies: DataFrame) -> DataFrame:
    """Feedbacks per booking channel and cabin, and which share of them is negative."""
    with_text = bookings.filter(~is_blank("feedback_text"))
    counts = feedback_with_replies(with_text, replies, keep=["channel"]).groupBy("channel", "cabin").agg(
        F.count("*").alias("feedbacks"), F.count_if(F.col("sentimento") == "negativo").alias("negativos"),
    )
    return counts.withColumn("share", F.col("negativos") / F.col("feedbacks"))


def structure_from_replies(tickets: DataFrame, replies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Attach the newest ticket reply and expose it as validated JSON plus flat columns.

    Columns named in ``keep`` are carried along.
    """
    latest = latest_replies(replies, "tickets").withColumnRenamed("subject_id", "ticket_id")
    joined = with_parsed_object(tickets.select(*TICKET_COLUMNS, *keep).join(latest, "ticket_id", "left"), "raw_text")
    v = F.col("_v")
    return joined.select(
        *TICKET_COLUMNS,
        F.when(v.isNotNull(), F.col("_span")).alias("analise"),
        *[string_field(v, k).alias(k) for k in TICKET_STRING_KEYS[:4]],
        number_field(v, "orcamento_brl").alias("orcamento_brl"),
        string_field(v, "resumo_pt").alias("resumo_pt"),
        string_field(v, "tipo_viagem").alias("tipo_viagem"),
        string_array_field(v, "datas_mencionadas").alias("datas_mencionadas"),
        integral_field(v, "tamanho_grupo").alias("tamanho_grupo"),
        *keep,
    )


def tickets_structured(tickets: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct support tickets with the model's structured analysis."""
    return structure_from_replies(tickets.dropDuplicates(), replies)


# Reference SQL (DuckDB) for the enrichment queries.
def _latest_reply_sql(task: str, key: str = "subject_id") -> str:
    return f"""(SELECT {key} AS subject, raw_text FROM (
  SELECT {key}, raw_text, row_number() OVER (PARTITION BY {key} ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM model_replies WHERE task = '{task}' AND raw_text IS NOT NULL AND {key} IS NOT NULL) WHERE rn = 1)"""


def _json_string_sql(span: str, key: str) -> str:
    return f"CASE WHEN json_type({span}, '$.{key}') = 'VARCHAR' THEN json_extract_string({span}, '$.{key}') END"


def _json_number_sql(span: str, key: str) -> str:
    return (f"CASE WHEN json_type({span}, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({span}, '$.{key}') AS DOUBLE) "
            f"WHEN json_type({span}, '$.{key}') = 'VARCHAR' THEN TRY_CAST(json_extract_string({span}, '$.{key}') AS DOUBLE) END")


def _json_integral_sql(span: str, key: str, low=None, high=None) -> str:
    d = _json_number_sql(span, key)
    cond = f"({d}) = floor({d}) AND abs({d}) < 2147483648"
    if low is not None:
        cond += f" AND ({d}) >= {low}"
    if high is not None:
        cond += f" AND ({d}) <= {high}"
    return f"CASE WHEN {cond} THEN CAST({d} AS INTEGER) END"


def _valid_span_sql(raw: str) -> str:
    span = f"nullif(regexp_extract({raw}, '(?s)(\\{{.*\\}})', 1), '')"
    return f"CASE WHEN json_valid({span}) THEN {span} END"


def feedback_classified_sql(silver_bookings_sql: str) -> str:
    """Reference SQL (DuckDB) of the classified feedback over the given silver bookings SQL."""
    return f"""
SELECT b.booking_id, b.flight_id, b.customer_id, b.booking_date, b.cabin, b.feedback_text,
       {_json_string_sql('j', 'sentimento')} AS sentimento,
       {_json_string_sql('j', 'categoria')} AS categoria,
       {_json_integral_sql('j', 'severidade', 1, 5)} AS severidade
FROM ({silver_bookings_sql}) b
LEFT JOIN (SELECT subject, {_valid_span_sql('raw_text')} AS j FROM {_latest_reply_sql('feedback')}) r
  ON r.subject = b.booking_id
WHERE b.feedback_text IS NOT NULL AND regexp_matches(b.feedback_text, '[^\\s\\x0b\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{85}}]')
"""


def tickets_structured_sql() -> str:
    """Reference SQL (DuckDB) of the structured tickets."""
    return f"""
SELECT t.ticket_id, t.received_at, t.marca, t.canal, t.customer_id, t.mensagem, j AS analise,
       {_json_string_sql('j', 'intent')} AS intent,
       {_json_string_sql('j', 'urgencia')} AS urgencia,
       {_json_string_sql('j', 'sentimento')} AS sentimento,
       {_json_string_sql('j', 'destino')} AS destino,
       {_json_number_sql('j', 'orcamento_brl')} AS orcamento_brl,
       {_json_string_sql('j', 'resumo_pt')} AS resumo_pt,
       {_json_string_sql('j', 'tipo_viagem')} AS tipo_viagem,
       CASE WHEN json_type(j, '$.datas_mencionadas') = 'ARRAY'
             AND coalesce(list_bool_and(list_transform(json_extract(j, '$.datas_mencionadas[*]'), lambda x: json_type(x) = 'VARCHAR')), true)
            THEN CAST(json_extract_string(j, '$.datas_mencionadas[*]') AS VARCHAR[]) END AS datas_mencionadas,
       {_json_integral_sql('j', 'tamanho_grupo')} AS tamanho_grupo
FROM (SELECT DISTINCT * FROM support_tickets) t
LEFT JOIN (SELECT subject, {_valid_span_sql('raw_text')} AS j FROM {_latest_reply_sql('tickets')}) r
  ON r.subject = t.ticket_id
"""
