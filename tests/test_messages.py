"""Test payload parsing and validation. All payloads, including the corrupted ones, are synthetic."""

import json
import random

from tests.support import (
    device,
    identification,
    log,
    publication,
    make_raw_df,
    collect_sorted_rows,
)
from weirwatch.operators import traffic
from weirwatch.operators.dialects import describe_second_dialect
from weirwatch.operators.fleet import parse_identifications
from weirwatch.operators.messages import (
    classify_devices,
    explode_devices,
    extract_logs,
    to_envelopes,
)

LOG_BYTES = json.dumps(log()).encode()
CASES = {
    "malformed_json": [
        *(b"", b"null", b"12", b'"text"', b"[" + LOG_BYTES + b"]"),
        *(LOG_BYTES[:-1], b"{'type': 'log'}", b'{"data": NaN}'),
        *(
            LOG_BYTES + suffix
            for suffix in (b" x", LOG_BYTES, b",{}", b"]}", b',{"_checksum":"1"}]}')
        ),
        b'{"data":"a\n,"type":"log"}',
        b"\xef\xbb\xbf" + LOG_BYTES,
    ],
    "unknown_type": [
        {},
        publication(type="Publication"),
        publication(type="collect"),
        publication(type=[]),
    ],
    "bad_timestamp": [
        publication(None, "x", gathered_at=None),
        log(gathered_at=1709553600),
    ],
    "missing_id": [
        publication(None, "x"),
        log(None),
        log() | {"gateway": '{"uuid": "g1"}'},
        identification(None),
    ],
    "bad_value": [
        publication("x" * 37, data) for data in ("", "23,5", "nan", True, {"v": 3}, [1])
    ],
    "too_long": [
        publication("x" * 37),
        log(data="é" * 32_768),
        identification(name="n" * 256),
        identification(devices=[device("x" * 37)]),
        identification(devices=[7, device(name="n" * 256)]),
    ],
    None: [
        publication("💧" * 36, None, gateway="g" * 99, devices=3, tries="many"),
        log(data="x" * 65_535, uuid="x" * 99),
        identification(devices=None),
        identification(devices={"uuid": "x" * 37, "driver": "ph"}),
        identification(
            devices=[device("x" * 37, "reset"), device(None, name="n" * 256)]
        ),
        b" \n" + LOG_BYTES + b"\t",
        b'{"type":"nonsense",' + LOG_BYTES[1:],
    ],
}


def test_reports_first_matching_reject_reason(spark):
    payloads, reasons = zip(
        *(
            (payload, reason)
            for reason, examples in CASES.items()
            for payload in examples
        )
    )
    outcomes = collect_sorted_rows(
        to_envelopes(make_raw_df(spark, payloads)), "seq", "reject_reason"
    )
    assert outcomes == list(enumerate(reasons, start=1))


def test_corrupted_payloads_are_malformed_iff_not_json_objects(spark):
    rng = random.Random(3)
    valid_payload = json.dumps(
        identification(devices=[device(), 4], tries=1.5e-7, extra={"a": [True, None]})
    ).encode()

    def make_corrupted_payload() -> bytes:
        payload = bytearray(valid_payload)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload))
            payload[offset : offset + rng.randint(0, 2)] = rng.choices(
                b'{}[]",:\\ 0x\n\xff\xc3', k=rng.randint(0, 2)
            )
        return bytes(payload)

    def is_json_object(payload: bytes) -> bool:
        try:
            return isinstance(json.loads(payload.decode(errors="ignore")), dict)
        except ValueError:
            return False

    payloads = [make_corrupted_payload() for _ in range(5000)]
    outcomes = collect_sorted_rows(
        to_envelopes(make_raw_df(spark, payloads)), "payload", "reject_reason"
    )
    assert [
        payload
        for payload, reason in outcomes
        if (reason != "malformed_json") != is_json_object(payload)
    ] == []


def test_log_text_is_preserved_except_for_invalid_bytes(spark):
    valid_text = " Água\n\N{REPLACEMENT CHARACTER}💧 "
    invalid_utf8_payload = (
        json.dumps(log(data=valid_text + "|"), ensure_ascii=False)
        .encode()
        .replace(b"|", b"\xff\xe2\x82")
    )
    payloads = [
        invalid_utf8_payload,
        log(data=valid_text),
        log(data=""),
        log(data=None),
        log(data=404),
        log(data=25.0),
    ]
    messages = [
        message
        for _, message in collect_sorted_rows(
            extract_logs(to_envelopes(make_raw_df(spark, payloads))), "id", "message"
        )
    ]
    assert messages == [valid_text, valid_text, "", None, "404", "25.0"]


def test_numeric_literals_are_preserved_verbatim_in_string_fields(spark):
    numbers = "12345678.9 1709553600.123456789 1e999 1.10 1.1 -0 -0.0 0.0001 0.001 23.45 1E+2 404".split()
    numbers.append("7" * 1200)

    def make_numeric_payloads(template: dict) -> list[bytes]:
        return [
            json.dumps(template).replace('"#"', number).encode() for number in numbers
        ]

    logs_df = make_raw_df(
        spark,
        [
            *make_numeric_payloads(log(data="#")),
            *make_numeric_payloads(log(data={"a": ["#", "#"], "b": ": 1.10,"})),
        ],
    )
    nested_json = [f'{{"a":[{number},{number}],"b":": 1.10,"}}' for number in numbers]
    assert [
        text
        for _, text in collect_sorted_rows(
            extract_logs(to_envelopes(logs_df)), "id", "message"
        )
    ] == numbers + nested_json
    devices_df = explode_devices(
        parse_identifications(
            make_raw_df(
                spark, make_numeric_payloads(identification("#", devices=[device("#")]))
            )
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(devices_df, "seq", "gateway_id", "sensor_id")
    ] == [(n, n) for n in numbers[:-1]]


def test_identifications_are_parsed_with_escapes_or_invalid_bytes_in_type(spark):
    entries = [
        5,
        device("s2", "reset"),
        device("s3", "wind"),
        json.dumps(device("only text")),
    ]
    payload = json.dumps(identification(devices=entries)).encode()
    escaped_payload = payload.replace(b"ident", b"\\" + b"u0069dent")
    raw_df = make_raw_df(
        spark,
        [
            payload,
            escaped_payload,
            payload.replace(b"ident", b"id\xffent"),
            publication(),
        ],
    )
    devices_df = classify_devices(explode_devices(parse_identifications(raw_df)))
    expected_devices = [
        (0, None, "no_uuid"),
        (1, None, "unknown_driver"),
        (2, 6, "typed"),
        (3, None, "no_uuid"),
    ]
    assert collect_sorted_rows(devices_df, "seq", "position", "type_id", "outcome") == [
        (seq, *row) for seq in (1, 2, 3) for row in expected_devices
    ]


def test_second_dialect_uses_driver_aliases_and_ignores_numeric_type(spark):
    sensors = [
        device("a", "sonda_ph", type=1),
        device("b", "driver_temp", type=1),
        device("c", "wind"),
    ]
    configuration = {
        "type": "configuration",
        "date": "2024-3-4 8:3:0",
        "gateway": {"uuid": "g1"},
        "sensors": sensors,
    }
    raw_df = make_raw_df(
        spark,
        [configuration, {"type": "collect", "date": "2024-3-4 8:3:0"}, publication()],
    )
    result_df = describe_second_dialect(raw_df, {"sonda_ph": "ph"})
    assert collect_sorted_rows(result_df, "kind", "reason", "typed_devices") == [
        ("identification", None, 2),
        ("publication", "missing_id", None),
    ]


def test_field_profile_distinguishes_json_types_and_keeps_last_duplicate_key(spark):
    payload = b'{"type":1,"type":"t","a":"1","b":1e999,"c":"{}","d":{"x":1,"x":2},"e\\"":[],"":null,"f":2,"f":false}'
    profile = collect_sorted_rows(
        traffic.profile_fields(make_raw_df(spark, [payload, b'{"type":7}'])),
        "message_type",
        "field",
        "json_type",
    )
    json_types = {
        "": "null",
        "a": "string",
        "b": "number",
        "c": "string",
        "d": "object",
        'e"': "array",
        "f": "boolean",
    }
    assert profile == [
        (None, "type", "number"),
        *(("t", *entry) for entry in json_types.items()),
        ("t", "type", "string"),
    ]


def test_shared_secrets_are_counted_but_not_exposed(spark):
    # Dummy token, not a real credential.
    token = {"token": "made-up-token"}
    payloads = [
        identification(gateway, git=token) for gateway in ("g1", "g1", "g2", None)
    ]
    exposure_df = traffic.audit_credential_exposure(
        make_raw_df(spark, [*payloads, identification(git={"token": ""})])
    )
    assert collect_sorted_rows(
        exposure_df, "gateway_id", "messages", "secrets", "widest_use"
    ) == [
        (None, 1, 1, 2),
        ("g1", 2, 1, 2),
        ("g2", 1, 1, 2),
    ]
    assert "made-up" not in str(exposure_df.collect())
