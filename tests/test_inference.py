"""Model calls: deduplicated inputs, validated answers, failures reported per row."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from aerolake.operators import inference


def echo_model():
    calls = []

    def answer(prompts):
        calls.append(len(prompts))
        out = []
        for p in prompts:
            if "boom" in p:
                raise RuntimeError("model failed")
            if "fence" in p:
                out.append('```json\n{"ok": true}\n```')
            elif "cut" in p:
                out.append('{"ok": tr')
            else:
                out.append(json.dumps({"len": len(p)}))
        return out

    return answer


def test_batch_infer_reports_failures_per_row(spark):
    # Made-up messages for the test.
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "fence"), (4, "cut"), (5, "boom"), (6, None)], "id long, t string")
    out = {r["id"]: r for r in inference.batch_infer(df, F.col("t"), echo_model).collect()}
    assert out[1]["analise"] == out[2]["analise"] == '{"len": 1}'
    assert out[3]["analise"] == '{"ok": true}' and out[3]["error"] is None
    assert out[4]["analise"] is None and out[4]["error"] == "answer is not a JSON object"
    assert out[5]["analise"] is None and "model failed" in out[5]["error"]
    assert out[6]["error"] == "no input"


def test_stored_answers_save_later_calls(spark, scratch_dir):
    """The model tells in each answer which run it was asked by, and fails for one text in the first."""
    def run(number, texts, name="m1"):
        def model():
            def answer(prompts):
                if number == 1 and "later" in prompts:
                    raise ValueError("not now")
                return [f'{{"run": {number}}}' for _ in prompts]
            return answer
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        out = inference.batch_infer(rows, F.col("t"), model, store=f"{scratch_dir}/answers", model_name=name).collect()
        assert len(out) == len(texts)
        return {r["t"]: r["analise"] and int(r["analise"][-2]) for r in out}

    assert run(1, ["a", "a", "b", "later", None]) == {"a": 1, "b": 1, "later": None, None: None}
    assert run(2, ["a", "c", "c", "later"]) == {"a": 1, "c": 2, "later": 2}
    assert run(3, ["a", "b", "c", "later"]) == {"a": 1, "b": 1, "c": 2, "later": 2}
    assert run(4, ["a"], "m2") == {"a": 4}


def test_rule_baselines_produce_valid_fields(spark):
    # Made-up tickets and feedback for the test.
    tickets = spark.createDataFrame([
        (1, None, "m", "c", 1, "Urgente, fiquei sem voo para Recife em 12/08, somos 3 pessoas, orçamento até R$ 5 mil"),
        (2, None, "m", "c", 2, None),
    ], "ticket_id long, received_at timestamp_ntz, marca string, canal string, customer_id long, mensagem string")
    out = {r["ticket_id"]: r for r in inference.structure_tickets(tickets).collect()}
    assert out[1]["urgencia"] == "critica" and out[1]["destino"] == "Recife" and out[1]["tamanho_grupo"] == 3
    assert out[1]["orcamento_brl"] == 5000.0 and out[1]["datas_mencionadas"] == ["12/08"]
    assert out[2]["analise"] is None and out[2]["error"] == "no input"
    bookings = spark.createDataFrame([
        (1, 1, 1, None, "Economy", 1.0, "app", "Mala extraviada, inaceitável!!"),
        (2, 1, 1, None, "Economy", 1.0, "app", "Adorei a viagem"),
        (3, 1, 1, None, "Economy", 1.0, "app", "   "),
    ], "booking_id long, flight_id long, customer_id long, booking_date date, cabin string, price_brl double, channel string, feedback_text string")
    fb = {r["booking_id"]: r for r in inference.classify_feedback(bookings).collect()}
    assert set(fb) == {1, 2}
    assert (fb[1]["sentimento"], fb[1]["categoria"]) == ("negativo", "bagagem") and 1 <= fb[1]["severidade"] <= 5
    assert fb[2]["sentimento"] == "positivo"


def test_claim_assessment_rejects_non_images(spark):
    files = spark.createDataFrame([
        ("l/claims/claim_1_furo_alca.jpg", 4, b"\xff\xd8\xff\xe0"),
        ("l/claims/claim_2_rasgo.jpg", 4, b"GIF8"),
    ], "path string, length long, content binary")
    out = {r["claim_id"]: r for r in inference.assess_claims(files).collect()}
    facts = json.loads(out["1_furo_alca"]["analise"])
    assert facts == {"avaliado": False, "formato": "jpeg", "bytes": 4, "completo": False}  # nothing is read from the name
    assert out["2_rasgo"]["analise"] is None and "JPEG" in out["2_rasgo"]["error"]


def test_prompts_hold_the_schema_of_the_answer(spark):
    rows = spark.createDataFrame([("Mala rasgada",), (None,)], "t string")
    first, second = [r[0] for r in rows.select(inference.prompt_for("feedback", F.col("t"))).collect()]
    schema, text = first.removeprefix("schema: ").split("\ninput: ")
    assert (text, second) == ("Mala rasgada", None)
    assert json.loads(schema)["required"] == ["sentimento", "categoria", "severidade"]


def test_distinct_inputs_are_found_without_sorting_texts(spark):
    # Made-up messages for the test; a missing file differs from one with the digest of its prompt.
    df = spark.createDataFrame([(1, "a", b"x"), (2, "a", b"x"), (3, "a", None), (4, "b", None)], "id long, t string, f binary")
    for files in (None, "f"):
        out = inference.batch_infer(df, F.col("t"), lambda: lambda items: [json.dumps({"n": str(i)}) for i in items], files=files)
        assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]
