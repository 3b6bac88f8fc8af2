"""JSON handling against Python's parser. The payloads and their damage are made up for the tests."""

import json
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetring.operators.admission import validate_payloads
from fleetring.operators.decoding import FLAG_FIELDS, decode_payloads, parse_payloads
from fleetring.operators.metrics import MEASUREMENT_COLUMNS, measurements
from fleetring.operators.status import explode_masks
from tests.brute_force import basics
from tests.brute_force.basics import INVALID, canonical, parse
from tests.comparing import assert_same_rows, make_df, collect_rows
from tests.odd_fleet import EDGE_CASE_PAYLOADS

VALID_PAYLOAD = (
    '{"status": 3, "status masks": {"fan": 1, "link": 12}, "log": "a\\"b", "output": [{"sensor": "env", '
    '"data": [{"name": "temp", "timemillis": 1234, "value": 21.5, "unit": "C"}, {"name": "rh"}]}]}'
)

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


def make_payloads_df(spark, payloads):
    return make_df(spark, list(enumerate(payloads)), "seq bigint, datastring string")


def normalize(spark, payloads):
    validated_df = validate_payloads(make_payloads_df(spark, payloads))
    return [
        payload
        for _, payload in sorted(collect_rows(validated_df.select("seq", "normalized")))
    ]


def make_malformed_payloads():
    rng = random.Random(6)
    payloads = [
        fragment
        for pos in range(len(VALID_PAYLOAD) + 1)
        for fragment in (VALID_PAYLOAD[:pos], VALID_PAYLOAD[pos:])
    ]
    for _ in range(6000):
        pos = rng.randrange(len(VALID_PAYLOAD) + 1)
        token = rng.choice(
            [*"{}[]\",:\\ \t\n\x00-+.e07/'", "", "null", "NaN", "/**/", "\ufeff"]
        )
        payloads.append(
            VALID_PAYLOAD[:pos] + token + VALID_PAYLOAD[pos + rng.randrange(3) :]
        )
    return payloads + EDGE_CASE_PAYLOADS


def test_validation_is_strict_regardless_of_decoded_fields(spark):
    payloads = make_malformed_payloads()
    expected = [
        (seq, parse(payload) is not INVALID) for seq, payload in enumerate(payloads)
    ]
    df = make_payloads_df(spark, payloads)
    for fields in [(), FLAG_FIELDS, ("sensors",)]:
        assert_same_rows(parse_payloads(df, *fields).select("seq", "is_json"), expected)
    assert_same_rows(
        validate_payloads(df).selectExpr("seq", "verdict = 'valid'"), expected
    )


def test_malformed_payload_decoding_matches_python(spark):
    payloads = make_malformed_payloads()
    decoded_df = decode_payloads(
        make_payloads_df(spark, payloads), *FLAG_FIELDS, "sensors"
    )
    values = list(enumerate(map(parse, payloads)))
    assert_same_rows(
        measurements(decoded_df).select("seq", *MEASUREMENT_COLUMNS),
        [
            (seq, *measurement)
            for seq, value in values
            for measurement in basics.extract_measurements(value)
        ],
    )
    assert_same_rows(
        explode_masks(decoded_df).select("seq", "state", "mask", "status"),
        [
            flag[1:5]
            for seq, value in values
            for flag in basics.extract_flags(None, seq, value)
        ],
    )


def test_values_keep_decimal_precision_and_invalid_values_become_null(spark):
    cases = {
        "0.0000000000005": "0.000000000001",
        "-0.0000000000005": "-0.000000000001",
        "0.00000000000049999999999999999999999999999999999": "0",
        "2e23": "2e23",
        '"1.5E+2"': "150",
        "12345678901234567890123456.1234567890125": "12345678901234567890123456.123456789013",
        "1e-999999999": "0",
        "0e999": "0",
        "1e999999999": None,
        "100000000000000000000000000": None,
        '"1,000"': None,
        '"١٢"': None,
        '"Infinity"': None,
        '""': None,
        "[1]": None,
    }
    payloads = [
        f'{{"output":[{{"data":[{{"value":{literal}}}]}}]}}' for literal in cases
    ]
    values_df = measurements(
        decode_payloads(make_payloads_df(spark, payloads), "sensors")
    ).select("seq", "value")
    assert_same_rows(
        values_df,
        [(seq, value and Decimal(value)) for seq, value in enumerate(cases.values())],
    )


def test_long_and_deeply_nested_payloads_are_fully_parsed(spark):
    suffix = '"output":[{"sensor":"env","data":[{"name":"last","value":1e2}]}]}'
    payloads = [
        '{"log":"' + '\\"' * 200_000 + '",' + suffix,
        '{"deep":' + "[" * 200 + "]" * 200 + "," + suffix,
    ]
    actual_df = measurements(
        decode_payloads(make_payloads_df(spark, payloads), "sensors")
    ).select("metric", "value")
    assert collect_rows(actual_df) == [("last", 100)] * 2
    assert [parse(payload) for payload in normalize(spark, payloads)] == [
        parse(payload) for payload in payloads
    ]


def test_json_exceeding_parser_limits_is_validated_and_decoded(spark):
    valid = [
        "[" * 1000 + "]" * 1000,
        '{"k":[' * 2500 + "1" + "]}" * 2500,
        "1" * 1100,
        '{"' + "k" * 60_000 + '":1}',
    ]
    valid += [
        "[" + ",".join(["[" * 900 + '"]"' + "]" * 900] * 3) + "]",
        r'["\ud800","\\ud800","\udc00x"]',
    ]
    malformed = [
        "[" * 1000 + "]" * 999,
        "[" * 1000 + "1,]" + "]" * 999,
        "[" * 1000 + "]" * 600 + "}" + "]" * 399,
    ]
    malformed += [
        "0" + "1" * 1100,
        "{" + "1" * 1100 + ":1}",
        '{"' + "k" * 60_000 + '\\q":1}',
    ]
    malformed += ["[" * 900 + "]" * 900 + "[]"]
    payloads = (
        [
            f'{{"log":{part},"output":[{{"data":[{{"value":7}}]}}]}}'
            for part in valid + malformed
        ]
        + valid
        + malformed
    )
    validity = ([True] * len(valid) + [False] * len(malformed)) * 2
    for fields in [(), ("sensors",)]:
        assert_same_rows(
            parse_payloads(make_payloads_df(spark, payloads), *fields).select(
                "seq", "is_json"
            ),
            enumerate(validity),
        )
    actual_df = measurements(
        decode_payloads(make_payloads_df(spark, payloads), "sensors")
    ).select("seq", "value")
    assert_same_rows(actual_df, [(seq, 7) for seq in range(len(valid))])
    expected = [
        payload.replace("1" * 1100, "1" * 1100 + "e0") if is_valid else None
        for payload, is_valid in zip(payloads, validity)
    ]
    assert (
        normalize(spark, [payload.replace(":", " : ") for payload in payloads])
        == expected
    )


def test_non_string_labels_decode_identically_regardless_of_value_type(spark):
    items = [
        f'{{"name":1.50,"unit":{{"z":"1.5","k":1.5}},"value":{value}}}'
        for value in ("2", '"2"')
    ]
    payloads = [f'{{"output":[{{"sensor":[0.5],"data":[{item}]}}]}}' for item in items]
    actual_df = measurements(
        decode_payloads(make_payloads_df(spark, payloads), "sensors")
    ).select("sensorname", "metric", "unit")
    assert collect_rows(actual_df) == [("[0.5]", "1.50", '{"k":1.5,"z":"1.5"}')] * 2


def test_normalized_text_is_equal_only_for_equivalent_json(spark):
    equivalence_classes = [
        [
            '{"a":1,"b":[1,2]}',
            ' { "b" : [ 1 , 2 ] ,\n"a":0, "\\u0061":1.00 } ',
            '{"b":[1e0,0.2E1],"a":1}',
        ],
        ['{"a":1,"b":[2,1]}'],
        ["[1000,0.00001,-0.0,12.5]", "[1e3,1e-5,0e7,125e-1]"],
        ["3.4e38", "340000000000000000000000000000000000000", "34E+37"],
        ["1e400", "10e399"],
        ["1e401"],
        ["1e-38", "0." + "0" * 37 + "1"],
        ["0.1", "0.1" + "0" * 50],
        ["0.1" + "0" * 50 + "1"],
        ['"1e3"'],
    ]
    normalized = iter(
        normalize(
            spark, [payload for variants in equivalence_classes for payload in variants]
        )
    )
    groups = [{next(normalized) for _ in variants} for variants in equivalence_classes]
    assert all(len(group) == 1 for group in groups)
    assert len(set().union(*groups)) == len(groups)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_values, min_size=60, max_size=60))
def test_normalization_preserves_value_and_is_idempotent(spark, values):
    payloads = [json.dumps(value, indent=1) for value in values]
    normalized = normalize(spark, payloads)
    assert [canonical(parse(payload)) for payload in normalized] == [
        canonical(parse(payload)) for payload in payloads
    ]
    assert normalize(spark, normalized) == normalized


def test_positions_are_consecutive_across_thousands_of_sensors(spark):
    output = [
        {"sensor": str(i), "data": [{"name": "m", "value": 1}] * (i % 3)}
        for i in range(30_000)
    ]
    decoded_df = decode_payloads(
        make_df(spark, [(json.dumps({"output": output}),)], "datastring string"),
        "sensors",
    )
    sensor_names = [entry["sensor"] for entry in output for _ in entry["data"]]
    assert sorted(
        collect_rows(measurements(decoded_df).select("pos", "sensorname"))
    ) == list(enumerate(sensor_names, 1))
