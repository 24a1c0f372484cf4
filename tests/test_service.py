"""Lookups over a client that gives back stored answers send the requests they should, and no more."""

from collections import Counter

from kerbside import constants as C
from kerbside.operators import service
from tests.conftest import data_dir


def stored(spark, name, *keys):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    rows = table.select(*keys, "status", "body").filter("status IS NOT NULL").collect()
    return {"/" + "/".join(r[k] for k in keys): (r.status, r.body) for r in rows if all(r[k] and r[k].isalnum() for k in keys)}


def client_of(answers):
    return lambda: lambda path: answers.get(path, (404, "{}"))


def test_decodes_stop_at_the_first_usable_or_unreachable_state(spark):
    answers = stored(spark, "decode_responses", "plate", "state")
    plates = sorted({path.split("/")[1] for path in answers})
    want = Counter()
    for plate in plates:
        for state in C.STATE_PRIORITY:
            status, body = answers.get(f"/{plate}/{state}", (404, "{}"))
            want[plate, state, status, body] += 1
            if service.usable_decode(status, body) or status in service.RETRY_STATUSES:
                break
    asked = spark.createDataFrame([(p,) for p in plates * 2], "plate string")
    got = service.fetch_decodes(asked, client_of(answers), tasks=3, retries=0).collect()
    assert Counter((r.plate, r.state, r.status, r.body) for r in got) == want and plates


def test_one_value_request_for_each_vin(spark):
    answers = stored(spark, "market_responses", "vin")
    vins = [path[1:] for path in answers]
    asked = spark.createDataFrame([(v,) for v in [*vins, *vins, None, ""]], "vin string")
    got = service.fetch_values(asked, client_of(answers), tasks=3, retries=0).collect()
    assert sorted(("/" + r.vin, (r.status, r.body)) for r in got) == sorted(answers.items()) and vins


def test_stored_answers_are_not_bought_again_and_failures_are(spark, tmp_path):
    path, log = str(tmp_path / "answers"), tmp_path / "log"
    log.mkdir()

    # Made-up service: B2 fails until the file "up" exists; every request leaves a file in the log.
    def client():
        def ask(request):
            (log / f"{request[1:]}-{len(list(log.iterdir()))}").touch()
            if request == "/B2" and not (tmp_path / "up").exists():
                raise TimeoutError("no answer")
            return 200, "{}"

        return ask

    def run(vins):
        keys = spark.createDataFrame([(v,) for v in vins], "vin string")
        fetch = lambda part: service.fetch_values(part, client, tasks=1, retries=0)
        before = len(list(log.iterdir()))
        rows = service.stored_answers(keys, "vin", fetch, service.MARKET_RESPONSE_SCHEMA, path, portion=1).collect()
        return sorted((r.vin, r.status) for r in rows if r.status), len(list(log.iterdir())) - before

    assert run(["A1", "B2", "A1", None, ""]) == ([("A1", 200)], 2)
    assert run(["A1", "B2", "C3"]) == ([("A1", 200), ("C3", 200)], 2)
    (tmp_path / "up").touch()
    assert run(["A1", "B2", "C3"]) == ([("A1", 200), ("B2", 200), ("C3", 200)], 1)
    assert run(["A1", "B2", "C3"])[1] == 0


def test_a_state_that_gives_no_answer_ends_the_cascade(spark):
    # Made-up service: the second state never answers, the third would.
    usable = '{"data": {"intro": {"vin": "V"}, "basic": {"make": "M", "model": "N", "year": 1}}}'

    def client():
        def ask(path):
            if path.endswith(C.STATE_PRIORITY[1]):
                raise TimeoutError("no answer")
            return (200, usable) if path.endswith(C.STATE_PRIORITY[2]) else (404, "{}")

        return ask

    got = service.fetch_decodes(spark.createDataFrame([("A1",)], "plate string"), client, tasks=1, retries=0).collect()
    assert [(r.state, r.status) for r in got] == [(C.STATE_PRIORITY[0], 404), (C.STATE_PRIORITY[1], None)]
