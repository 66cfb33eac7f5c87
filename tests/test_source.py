"""Tests for API fetching and bronze ingestion. The API is mocked, so no network requests are made."""

import io
import json
import random
import urllib.error
from datetime import timedelta
from itertools import product
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import TaskContext

from tests.builders import (
    RUN_STARTED_AT,
    make_df,
    page,
    make_response,
    make_source_record,
    table,
    collect_sorted_rows,
)
from yearbook.plans.ingest import (
    FetchError,
    bronze_ingest,
    page_outcomes,
    unwrap_envelope,
)
from yearbook.sources import api
from yearbook.sources.envelope import parse_envelope_as_text
from yearbook.sources.raw import scan_raw_lines
from yearbook.sources.settings import SourceSettings


def source(*codes):
    return SourceSettings("https://source.invalid/v2/", 2, codes, 1990, 2024)


def make_mock_transport(statuses_by_code, call_log_dir: Path):
    """Build a transport that returns each page's configured statuses in order and logs every call."""
    bodies = {
        code: page(len(pages), [make_source_record(indicator=code)])
        for code, pages in statuses_by_code.items()
    }

    def transport(url, timeout):
        code = urlsplit(url).path.rsplit("/", 1)[1]
        page_number = int(parse_qs(urlsplit(url).query)["page"][0])
        call_log = call_log_dir / f"{code}-{page_number}"
        with call_log.open("a") as log_file:
            log_file.write(f"{timeout}\n")
        status = statuses_by_code[code][page_number - 1][
            len(call_log.read_text().split()) - 1
        ]
        if status is None:
            raise TimeoutError(url)
        return status, bodies[code] if status == 200 else "<html>"

    return transport


def test_pages_are_fetched_once_and_follow_retry_policy(spark, tmp_path):
    statuses_by_code = {
        "LONG": [[200], [400, None, 200], [200]],
        "DOWN": [[503, 502, 500, 504, 200], [200]],
        "GONE": [[404, 200]],
    }
    sleep_log = tmp_path / "waits"

    def sleep(seconds):
        with sleep_log.open("a") as log_file:
            log_file.write(f"{seconds}\n")

    transport = make_mock_transport(statuses_by_code, tmp_path)
    responses_df = api.paged_source(
        spark,
        source(*statuses_by_code),
        RUN_STARTED_AT,
        connections=2,
        transport=transport,
        sleep=sleep,
    )
    assert collect_sorted_rows(page_outcomes(responses_df).drop("run_started_at")) == [
        ("DOWN", 1, 4, 504, "exhausted", 14),
        ("GONE", 1, 1, 404, "rejected", 0),
        ("LONG", 1, 1, 200, "ok", 0),
        ("LONG", 2, 3, 200, "ok", 6),
        ("LONG", 3, 1, 200, "ok", 0),
    ]
    timeouts = [
        timeout
        for call_log in tmp_path.glob("*-*")
        for timeout in call_log.read_text().split()
    ]
    assert timeouts == ["120"] * responses_df.count() and len(timeouts) == 10
    assert sorted(map(int, sleep_log.read_text().split())) == [2, 2, 4, 4, 8]


def test_concurrent_requests_respect_connection_limit(spark):
    body = page(12, [make_source_record()])

    def transport(url, timeout):
        return 200, (
            body if url.endswith("page=1") else str(TaskContext.get().partitionId())
        )

    on_demand_df = make_df(spark, "indicator_code string", [("A",), ("B",), ("B",)])
    responses_df = api.paged_source(
        spark,
        source("A"),
        RUN_STARTED_AT,
        on_demand=on_demand_df,
        connections=3,
        transport=transport,
    )
    assert responses_df.count() == 24
    assert {row.body for row in responses_df.filter("page > 1").collect()} == {
        "0",
        "1",
        "2",
    }


def test_page_url():
    assert api.build_page_url(source(), "A/B C", 3) == (
        "https://source.invalid/v2/country/all/indicator/A%2FB%20C?format=json&per_page=2&date=1990:2024&page=3"
    )


def test_invalid_settings_are_rejected(spark):
    with pytest.raises(ValueError, match="integers"):
        api.paged_source(
            spark,
            SourceSettings("https://source.invalid", None, ("A",), 1990, 2024),
            RUN_STARTED_AT,
        )


def test_http_get_returns_status_and_body(monkeypatch):
    class MockResponse(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        if url == "refused":
            raise urllib.error.HTTPError(url, 503, "busy", None, io.BytesIO(b"later"))
        if url == "cut":
            raise api.http.client.IncompleteRead(b"")
        return MockResponse("\ufeff[é]".encode())

    monkeypatch.setattr(api.urllib.request, "urlopen", urlopen)
    assert api.http_get("fine", 1) == (200, "[é]")
    assert api.http_get("refused", 1) == (503, "later")
    with pytest.raises(OSError):
        api.http_get("cut", 1)


def read_landed_records(spark, root):
    rows = collect_sorted_rows(scan_raw_lines(spark, root))
    return [
        (run_date.day, code, json.loads(text))
        for run_date, code, _, text in rows
        if text
    ]


def test_ingest_preserves_record_content_and_order_and_adds_timestamp(
    spark, many_tasks, small_files, lake
):
    records = [
        {"z": None, "n": number, "new": {"deep": ["é", 1.5]}} for number in range(120)
    ]
    pages = [
        make_response("A", number + 1, page(12, records[10 * number :][:10]))
        for number in reversed(range(12))
    ]
    bronze_ingest(table(spark, "api_responses", pages), lake.bronze)
    expected = [
        {**record, "_ingested_at": "2025-03-17T06:00:03.846125+00:00"}
        for record in records
    ]
    assert json.dumps(
        [record for _, _, record in read_landed_records(spark, lake.bronze)]
    ) == json.dumps(expected)
    assert (
        len(list(Path(lake.bronze).glob("run_date=2025-03-17/indicator_code=A/part-*")))
        > 1
    )


def fetch_pages_sequentially(responses):
    """Return the records a client would get by paginating sequentially, or None if the fetch fails."""
    records, page_number, last_page = [], 1, 1
    while page_number <= last_page:
        attempts = (
            responses.get((page_number, attempt), (None, None))
            for attempt in (1, 2, 3, 4)
        )
        status, body = next(
            (response for response in attempts if response[0] not in (None, 400, 503)),
            (None, None),
        )
        if status != 200 or not body.endswith("]"):
            return None
        meta, page_records = json.loads(body)
        if page_number == 1 and meta["pages"] is None:
            return None
        if not page_records:
            break
        records += page_records
        page_number, last_page = page_number + 1, (
            int(meta["pages"]) if page_number == 1 else last_page
        )
    return records


def test_ingest_matches_sequential_pagination(spark, lake):
    rng = random.Random(11)

    def make_random_response(page_number):
        page_records = rng.choice(
            [
                None,
                [],
                *[[{"page": page_number, "n": n} for n in range(rng.randint(1, 3))]]
                * 10,
            ]
        )
        body = page(rng.choice((None, 0, 1, 2, "3", 3, 4, 4)), page_records)
        return rng.choice((200,) * 14 + (None, 400, 503, 404)), body[:-1] + rng.choice(
            "]" * 30 + " "
        )

    request_keys = [
        (page_number, attempt) for page_number in range(1, 6) for attempt in range(1, 6)
    ]
    fetches = {
        f"F{index:02d}": {
            key: make_random_response(key[0])
            for key in request_keys
            if rng.random() < 0.6
        }
        for index in range(80)
    }
    response_rows = [
        make_response(code, page_number, body, status, attempt)
        for code, responses in fetches.items()
        for (page_number, attempt), (status, body) in responses.items()
    ]
    expected = {
        code: fetch_pages_sequentially(responses) for code, responses in fetches.items()
    }
    with pytest.raises(FetchError) as exc_info:
        bronze_ingest(table(spark, "api_responses", response_rows), lake.bronze)
    failed_df = spark.read.parquet(exc_info.value.table).select("indicator_code")
    assert collect_sorted_rows(failed_df) == [
        (code,) for code in expected if expected[code] is None
    ]
    assert [
        (code, record["page"], record["n"])
        for _, code, record in read_landed_records(spark, lake.bronze)
    ] == [
        (code, record["page"], record["n"])
        for code, records in expected.items()
        for record in records or ()
    ]


def test_all_failed_fetches_are_recorded(spark, lake):
    responses_df = table(
        spark,
        "api_responses",
        [make_response(f"F{index:04d}", 1, "", 404) for index in range(1200)],
    )
    with pytest.raises(
        FetchError,
        match=f"F0009 of .* and 1190 more, all listed in {lake.failed_fetches}",
    ):
        bronze_ingest(responses_df, lake.bronze, failures=lake.failed_fetches)
    assert (
        spark.read.parquet(lake.failed_fetches)
        .select("indicator_code")
        .distinct()
        .count()
        == 1200
    )


def test_pagination_stops_soon_after_empty_page_regardless_of_declared_count(spark):
    bodies = page(2**31 - 1, [make_source_record()]), page(2**31 - 1, [])

    def transport(url, timeout):
        return 200, bodies[int(url.rsplit("=", 1)[1]) >= 20]

    assert (
        20
        <= api.paged_source(
            spark, source("A"), RUN_STARTED_AT, transport=transport
        ).count()
        <= 19 + 8
    )
    assert (
        api.paged_source(
            spark, source("A"), RUN_STARTED_AT, connections=1, transport=transport
        ).count()
        == 20
    )


def test_double_encoded_json_is_not_parsed_as_nested_json(spark, lake):
    # The bodies are intentionally malformed.
    valid_record = {"date": "2020", "note": "{not json", "value": "NaN"}
    meta = {"pages": 1}
    bodies = {
        "LIST": json.dumps([meta, json.dumps([valid_record])]),
        "META": json.dumps([json.dumps(meta), [valid_record]]),
        "RECORD": json.dumps([meta, [json.dumps(valid_record), valid_record]]),
        "ESCAPED": json.dumps([meta, "[]"]).replace('"[', '"\\u005b'),
        "REOPENED": '[{"pages":1},[{"date":"2020"}]]],"x":[1',
    }
    responses_df = table(
        spark,
        "api_responses",
        [make_response(code, 1, body) for code, body in bodies.items()],
    )
    with pytest.raises(
        FetchError, match="ESCAPED of .*LIST of .*META of .*REOPENED of"
    ):
        bronze_ingest(responses_df, lake.bronze)
    assert [
        list(record)[0] for _, _, record in read_landed_records(spark, lake.bronze)
    ] == ["record", "date"]
    assert collect_sorted_rows(
        unwrap_envelope(responses_df).select(
            "indicator_code", "declared_pages", "date", "value", "extra_keys"
        )
    ) == [
        ("META", None, "2020", None, "note"),
        ("RECORD", 1, None, None, ""),
        ("RECORD", 1, "2020", None, "note"),
    ]


def test_envelope_parsing_matches_strict_json_parser(spark):
    # Most of these bodies are intentionally malformed.
    metas = [
        '{"pages":1}',
        ' {"é":"中"}\n',
        '{"a":[1]}',
        '{"a":"},"}',
        '{"a":"}',
        '{"a"}',
        f'{{"a":"{"x" * 2000}"}}',
    ]
    payloads = [
        '[{"é":"😀"},{}]',
        " [ ] ",
        "null",
        '["}, "]',
        '[{}],[{"b":1}]',
        "[{}] [{}]",
        "[{},]",
        "[{}",
        "",
        "{}",
    ]
    suffixes = ("]", "] \r\n", "", "]]", "],", "}")
    bodies = list(map("".join, product(("[", " ["), metas, ",", payloads, suffixes)))

    def parse_expected_records(body: str) -> list | None:
        try:
            payload = json.loads(body)[1]
        except ValueError:
            return None
        return [] if payload is None else payload if isinstance(payload, list) else None

    for row in parse_envelope_as_text(
        make_df(spark, "body string", [(body,) for body in bodies])
    ).collect():
        actual = [
            json.loads(text) if is_object else text
            for text, is_object in row.records or ()
        ]
        assert (actual if row.is_envelope else None) == parse_expected_records(
            row.body
        ), row.body


def test_numbers_beyond_double_range_or_precision_are_ingested_verbatim(spark, lake):
    record = (
        '{"huge":1e400,"tiny":-2.5E-999,"long":[0.12345678901234567890123,1.5],"whole":123456789012345678901234,'
        '"text":"a \\" 1e400, b"}'
    )
    # All bodies except the first are intentionally malformed.
    payloads = {
        "SOUND": f"{record}, {record}",
        "KEY": "{1e400:1}",
        "PADDED": '{"a":01e400}',
        "TAIL": '{"a":1e400x}',
    }
    responses = [
        make_response(code, 1, f'[{{"pages":1}}, [{payload}]]')
        for code, payload in payloads.items()
    ]
    with pytest.raises(FetchError, match="KEY of .*PADDED of .*TAIL of"):
        bronze_ingest(table(spark, "api_responses", responses), lake.bronze)
    lines = [row.line for row in scan_raw_lines(spark, lake.bronze).collect()]
    assert [line.partition(',"_ingested_at"')[0] + "}" for line in lines] == [
        record,
        record,
    ]


def test_rerun_overwrites_only_successfully_fetched_partitions(spark, lake):
    def run_ingest(offset_hours, **bodies):
        rows = [
            make_response(
                code, 1, body, run=RUN_STARTED_AT + timedelta(hours=offset_hours)
            )
            for code, body in bodies.items()
        ]
        bronze_ingest(table(spark, "api_responses", rows), lake.bronze)

    old_body = page(1, [{"v": "old"}])
    new_body = page(1, [{"v": "new"}])
    run_ingest(
        0, REPLACED=old_body, EMPTIED=old_body, FAILED=old_body, SKIPPED=old_body
    )
    run_ingest(24, REPLACED=old_body)
    with pytest.raises(
        FetchError,
        match=r"^failed fetches: FAILED of 2025-03-17T07:00:03.846125\+00:00$",
    ):
        run_ingest(1, REPLACED=new_body, EMPTIED=page(0, None), FAILED=new_body[:-3])
    assert [
        (day, code, record["v"])
        for day, code, record in read_landed_records(spark, lake.bronze)
    ] == [
        (17, "FAILED", "old"),
        (17, "REPLACED", "new"),
        (17, "SKIPPED", "old"),
        (18, "REPLACED", "old"),
    ]
