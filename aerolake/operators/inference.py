"""Model calls as distributed jobs: tickets, feedback and claim photos turned into columns.

``batch_infer`` is the generic job: it builds a prompt per row, calls the model once per
distinct input (prompt plus attached bytes) inside Arrow-batched tasks, joins the answers back
by digest, keeps the JSON object of each answer when it parses and reports failures per row.
A model is a picklable factory: called once per task, it returns a function from a list of
inputs to a list of answer strings (an input is the prompt, or ``(prompt, bytes)`` with files).

Without a model, tickets and feedback are labelled by keyword rules written as Spark
expressions. These are offline baselines: they do not match a language model in quality.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import is_blank
from aerolake.functions.model_json import with_parsed_object
from aerolake.operators.dimensions import is_small
from aerolake.operators.documents import claim_ids
from aerolake.operators.enrichment import FEEDBACK_COLUMNS, TICKET_COLUMNS
from aerolake.sources import storage

ModelFactory = Callable[[], Callable[[list], list]]

ANSWER_SCHEMA = "_digest string, response string, error string"
#: Distinct inputs whose answers may be broadcast back to the rows.
BROADCAST_ANSWERS_MAX = 100_000


def _call_model(model: ModelFactory, with_files: bool, max_batch: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        answer = model()
        for batch in batches:
            digests = batch["_digest"].tolist()
            prompts = batch["_prompt"].tolist()
            inputs = list(zip(prompts, [bytes(b) if b is not None else None for b in batch["_bytes"]])) if with_files else prompts
            responses, errors = [], []
            for start in range(0, len(inputs), max_batch):
                chunk = inputs[start:start + max_batch]
                try:
                    got = list(answer(chunk))
                    if len(got) != len(chunk):
                        raise ValueError(f"model returned {len(got)} answers for {len(chunk)} inputs")
                    responses.extend(got)
                    errors.extend([None] * len(chunk))
                except Exception:
                    for item in chunk:  # retry one by one so a bad input fails alone
                        try:
                            responses.append(answer([item])[0])
                            errors.append(None)
                        except Exception as exc:
                            responses.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"_digest": digests, "response": responses, "error": errors})

    return run


def _stored_answers(inputs: DataFrame, call: Callable, store: str, model_name: str) -> DataFrame:
    """Answers to ``inputs``, from ``store`` where it has them; others are asked for and added to it.

    Every run adds a folder of its own, and only complete ones count. Failures are kept there too, but
    their inputs are asked again by the next run.
    """
    spark, schema = inputs.sparkSession, f"model string, {ANSWER_SCHEMA}"
    folders = [f"{store}/{name}" for name in storage.list_children(spark, store) if storage.path_exists(spark, f"{store}/{name}/_SUCCESS")]
    answers = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    answered = answers.where((F.col("model") == model_name) & F.col("response").isNotNull() & F.col("error").isNull())
    known = answered.drop("model").join(inputs.select("_digest"), "_digest", "left_semi").dropDuplicates(["_digest"])
    fresh = inputs.join(answered.select("_digest"), "_digest", "left_anti")
    if fresh.isEmpty():
        return known
    path = f"{store}/{uuid.uuid4().hex}"
    fresh.mapInPandas(call, ANSWER_SCHEMA).select(F.lit(model_name).alias("model"), "*").write.parquet(path)
    return known.unionByName(spark.read.schema(schema).parquet(path).drop("model"))


def batch_infer(df: DataFrame, prompt: Column, model: ModelFactory, files: str | None = None,
                max_batch: int = 32, store: str | None = None, model_name: str = "") -> DataFrame:
    """Add ``response`` (raw answer), ``analise`` (its JSON object, when valid) and ``error``.

    Inputs are deduplicated first, so a text repeated across many rows is sent once; only
    the distinct inputs pass through Python. With ``store``, a folder that outlasts the run, the model
    is called only for inputs that no earlier run has an answer to from a model of this name; a
    changed model needs a new name.
    """
    digest_parts = [prompt] + ([F.coalesce(F.sha2(F.col(files), 256), F.lit(""))] if files else [])
    rows = df.withColumns({"_prompt": prompt, "_digest": F.sha2(F.concat_ws("\u0000", *digest_parts), 256)})
    inputs = (
        rows.filter(F.col("_prompt").isNotNull())
        .select("_digest", "_prompt", *([F.col(files).alias("_bytes")] if files else []))
        .distinct()  # by whole rows, which equal digests share: found by hashing, so no task sorts the texts of all its rows
    )
    call = _call_model(model, files is not None, max_batch)
    answers = _stored_answers(inputs, call, store, model_name) if store else inputs.mapInPandas(call, ANSWER_SCHEMA)
    # Few distinct inputs (a hot text repeated across many rows) are joined back by broadcast,
    # so no shuffle partition receives every copy of the hot digest. Counting the distinct
    # inputs does not call the model.
    if is_small(inputs.select("_digest"), BROADCAST_ANSWERS_MAX):
        answers = F.broadcast(answers)
    joined = with_parsed_object(rows.join(answers, "_digest", "left"), "response")
    span = F.col("_span")
    valid = F.col("_v").isNotNull()
    error = F.coalesce(
        F.when(F.col("_prompt").isNull(), F.lit("no input")),
        F.col("error"),
        F.when(F.col("response").isNull(), F.lit("no answer")),
        F.when(~valid, F.lit("answer is not a JSON object")),
    )
    return joined.withColumns({"analise": F.when(valid, span), "error": error}).drop("_digest", "_prompt", "_span", "_v")


# ---- prompts ----------------------------------------------------------------------------------
_TEXT, _NUMBER = {"type": ["string", "null"]}, {"type": ["number", "null"]}
_FLAG, _TEXTS = {"type": "boolean"}, {"type": "array", "items": {"type": "string"}}


def _count(low: int, high: int | None = None) -> dict:
    return {"type": ["integer", "null"], "minimum": low} | ({} if high is None else {"maximum": high})


#: The fields of each kind of answer, declared as in JSON Schema.
ANSWER_FIELDS: dict[str, dict[str, dict]] = {
    "tickets": {
        "intent": _TEXT, "urgencia": {"enum": ["baixa", "media", "alta", "critica"]}, "sentimento": {"enum": ["positivo", "neutro", "negativo"]},
        "destino": _TEXT, "orcamento_brl": _NUMBER, "resumo_pt": _TEXT, "tipo_viagem": _TEXT, "datas_mencionadas": _TEXTS, "tamanho_grupo": _count(1),
    },
    "feedback": {
        "sentimento": {"enum": ["positivo", "neutro", "negativo"]},
        "categoria": {"enum": ["atraso", "bagagem", "atendimento", "aeronave", "preco", "outro"]}, "severidade": _count(1, 5),
    },
    "claims": {"tipo_dano": _TEXT, "severidade": _count(1, 5), "objetos_visiveis": _TEXTS, "descricao_pt": _TEXT, "requer_reembolso": _FLAG},
}


def prompt_for(task: str, value: Column) -> Column:
    """The prompt for one input of a task: the schema of its answer, then the input; NULL for NULL."""
    fields = ANSWER_FIELDS[task]
    schema = {"type": "object", "properties": fields, "required": list(fields), "additionalProperties": False}
    return F.concat(F.lit(f"schema: {json.dumps(schema)}\ninput: "), value)


# ---- keyword rule baselines (Spark expressions) ----------------------------------------------
def _first_match(text: Column, rules: list[tuple[str, str]], default: str | None) -> Column:
    expr = None
    for pattern, label in rules:
        cond = text.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# Ticket intents, checked in order (Portuguese keyword stems).
TICKET_INTENT_RULES = [
    (r"(?i)cancel", "cancelamento"),
    (r"(?i)reembols|estorn", "reembolso"),
    (r"(?i)remarc|trocar a data|alterar a data|mudar a data", "remarcacao"),
    (r"(?i)bagagem|mala", "bagagem"),
    (r"(?i)cota[cç]|pacote|quanto (fica|custa)|or[cç]amento|teto de", "cotacao"),
    (r"(?i)excelente|obrigad|parab[eé]ns|adorei|[oó]tim", "elogio"),
    (r"(?i)p[eé]ssim|absurd|reclam|ningu[eé]m ajudou|descaso", "reclamacao"),
]
NEGATIVE_WORDS = r"(?i)p[eé]ssim|absurd|horr[ií]vel|ningu[eé]m|nunca mais|rude|quebrad|extravi|atras|inaceit|descaso|sujo|caro|n[aã]o funcion|perdi"
POSITIVE_WORDS = r"(?i)excelente|obrigad|parab[eé]ns|adorei|[oó]tim|maravilh|perfeit|gostei|bom atendimento"
URGENCY_RULES = [
    (r"(?i)urgente|imediat|sem voo|sem hotel|agora|hoje", "critica"),
    (NEGATIVE_WORDS, "alta"),
    (r"(?i)cota[cç]|pacote|remarc|trocar a data|bagagem|mala|quanto", "media"),
]


def ticket_rules_analysis(message: Column) -> Column:
    """JSON analysis of a ticket message by keyword rules (same keys as a model answer)."""
    intent = _first_match(message, TICKET_INTENT_RULES, "outro")
    sentiment = F.when(message.rlike(NEGATIVE_WORDS), "negativo").when(message.rlike(POSITIVE_WORDS), "positivo").otherwise("neutro")
    destination = F.regexp_extract(message, r"para ([A-ZÀ-Ý][\p{L}]*(?: (?:d[aeo]s?|[A-ZÀ-Ý][\p{L}]*))*)", 1)
    thousands = F.regexp_extract(message, r"(?i)(?:R\$ ?)?([0-9]+(?:[.,][0-9]+)?) ?mil", 1)
    budget = F.translate(thousands, ",", ".").try_cast("double") * 1000
    group = F.coalesce(
        F.regexp_extract(message, r"(?i)(?:somos|vamos em|grupo de) ([0-9]+)", 1).try_cast("int"),
        F.regexp_extract(message, r"(?i)([0-9]+) (?:pessoas|adultos|passageiros)", 1).try_cast("int"),
    )
    trip = F.when(message.rlike(r"(?i)empresa|corporativ|reuni[aã]o|neg[oó]cio"), "negocios") \
        .when(message.rlike(r"(?i)fam[ií]lia|f[eé]rias|somos|pessoas|adultos|pacote|lua de mel"), "lazer")
    dest = F.when(destination != "", destination)
    summary = F.concat(F.lit("Cliente trata de "), intent, F.coalesce(F.concat(F.lit(" com destino "), dest), F.lit("")), F.lit("."))
    return F.to_json(F.struct(
        intent.alias("intent"),
        _first_match(message, URGENCY_RULES, "baixa").alias("urgencia"),
        sentiment.alias("sentimento"),
        dest.alias("destino"),
        F.when(thousands != "", budget).alias("orcamento_brl"),
        summary.alias("resumo_pt"),
        trip.alias("tipo_viagem"),
        F.regexp_extract_all(message, F.lit(r"\b([0-3]?[0-9]/[01]?[0-9](?:/[0-9]{2,4})?)\b"), 1).alias("datas_mencionadas"),
        group.alias("tamanho_grupo"),
    ), {"ignoreNullFields": "false"})


# Feedback categories, checked in order.
FEEDBACK_CATEGORY_RULES = [
    (r"(?i)atras|espera|horas|demor", "atraso"),
    (r"(?i)mala|bagagem|extravi", "bagagem"),
    (r"(?i)atend|rude|comiss[aá]ri|funcion[aá]ri|ningu[eé]m|grosseir", "atendimento"),
    (r"(?i)poltrona|ar-condicionado|ar condicionado|banheiro|aeronave|avi[aã]o|sujo|quebrad|n[aã]o funcion", "aeronave"),
    (r"(?i)caro|tarifa|pre[cç]o|taxa|cobran", "preco"),
]


def feedback_rules_analysis(text: Column) -> Column:
    """JSON classification of feedback text by keyword rules."""
    negative = text.rlike(NEGATIVE_WORDS)
    sentiment = F.when(negative, "negativo").when(text.rlike(POSITIVE_WORDS), "positivo").otherwise("neutro")
    strong = text.rlike(r"(?i)absurd|nunca mais|p[eé]ssim|horr[ií]vel|inaceit|!!")
    shouting = text.rlike(r"\p{Lu}{4,}")
    severity = F.when(negative, F.lit(3) + strong.cast("int") + shouting.cast("int")).otherwise(F.lit(1))
    return F.to_json(F.struct(
        sentiment.alias("sentimento"),
        _first_match(text, FEEDBACK_CATEGORY_RULES, "outro").alias("categoria"),
        severity.alias("severidade"),
    ))


def _read_ticket_analysis(df: DataFrame) -> DataFrame:
    from aerolake.functions.model_json import integral_field, number_field, string_array_field, string_field
    df = with_parsed_object(df, "analise")
    v = F.col("_v")
    return df.select(
        *TICKET_COLUMNS, "analise",
        *[string_field(v, k).alias(k) for k in ("intent", "urgencia", "sentimento", "destino")],
        number_field(v, "orcamento_brl").alias("orcamento_brl"),
        string_field(v, "resumo_pt").alias("resumo_pt"),
        string_field(v, "tipo_viagem").alias("tipo_viagem"),
        string_array_field(v, "datas_mencionadas").alias("datas_mencionadas"),
        integral_field(v, "tamanho_grupo").alias("tamanho_grupo"),
        "error",
    )


def structure_tickets(tickets: DataFrame, model: ModelFactory | None = None) -> DataFrame:
    """Ticket columns plus ``analise`` and its nine fields; keyword rules when no model is given."""
    distinct = tickets.select(*TICKET_COLUMNS).dropDuplicates()
    if model is None:
        labelled = distinct.withColumns({
            "analise": F.when(F.col("mensagem").isNotNull(), ticket_rules_analysis(F.col("mensagem"))),
            "error": F.when(F.col("mensagem").isNull(), F.lit("no input")),
        })
    else:
        labelled = batch_infer(distinct, prompt_for("tickets", F.col("mensagem")), model)
    return _read_ticket_analysis(labelled)


def classify_feedback(bookings: DataFrame, model: ModelFactory | None = None) -> DataFrame:
    """Bookings with non-blank feedback plus sentiment, category and severity (1-5)."""
    from aerolake.functions.model_json import integral_field, string_field
    rows = bookings.filter(~is_blank("feedback_text")).select(*FEEDBACK_COLUMNS).dropDuplicates()
    if model is None:
        labelled = rows.withColumns({"analise": feedback_rules_analysis(F.col("feedback_text")), "error": F.lit(None).cast("string")})
    else:
        labelled = batch_infer(rows, prompt_for("feedback", F.col("feedback_text")), model)
    labelled = with_parsed_object(labelled, "analise")
    v = F.col("_v")
    return labelled.select(
        *FEEDBACK_COLUMNS,
        string_field(v, "sentimento").alias("sentimento"),
        string_field(v, "categoria").alias("categoria"),
        integral_field(v, "severidade", 1, 5).alias("severidade"),
        "error",
    )


# ---- offline baseline models (Python, run inside tasks) ---------------------------------------
def photo_facts() -> Callable[[list], list]:
    """Stands in where there is no vision model: tells what the bytes show, and that nobody looked at the picture."""

    def answer(items: list) -> list:
        out = []
        for _, content in items:
            if not content or content[:3] != b"\xff\xd8\xff":
                raise ValueError("not a JPEG image")
            out.append(json.dumps({"avaliado": False, "formato": "jpeg", "bytes": len(content), "completo": content.rstrip(b"\0").endswith(b"\xff\xd9")}))
        return out

    return answer


def keyword_tagger(keywords: dict[str, str]) -> ModelFactory:
    """A stand-in text model: answers which labelled keywords occur in each prompt, as JSON."""

    def factory():
        lowered = {k.lower(): v for k, v in keywords.items()}

        def answer(prompts: list) -> list:
            out = []
            for prompt in prompts:
                text = prompt.lower()
                found = sorted({label for word, label in lowered.items() if word in text})
                out.append(json.dumps({"labels": found, "chars": len(prompt)}, ensure_ascii=False))
            return out

        return answer

    return factory


def assess_claims(files: DataFrame, model: ModelFactory = photo_facts) -> DataFrame:
    """Per claim photo: path, claim id, the model's JSON assessment and any error.

    Without a vision model the answer holds facts about the file only (``avaliado`` is false).
    """
    claims = claim_ids(files, keep=("content",))
    assessed = batch_infer(claims, prompt_for("claims", F.col("path")), model, files="content")
    return assessed.select("path", "claim_id", "analise", "error")
