"""Fuzz tests comparing the CSV and JSON parsers with Python's on deliberately corrupted lines."""

import csv
import json
import random
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from tarnhouse.functions import json_lines, large_json
from tarnhouse.sources import records
from tarnhouse.sources.datasets import LANDED_RECORD_SCHEMA
from tests.support import row_counts

LINES_SCHEMA = "file_path STRING, line_no BIGINT, line_text STRING"
REJECTED_FIELDS = (None, None, None, None)
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}

VALID_JSON_LINES = [
    '{"id":12,"dt":"2026-01-01","label":"a\\"b\\\\","note":null}',
    '{"note": "\\u00e9\\ud83d\\udce6\\n\\/", "id": -0, "x": [1.5e3, {"id": "in"}, true]}',
    '{"label":"x","label":"y","id":9223372036854775807,"end":{"end":null,"end":1}}',
    '{"id":1e999,"":false}',
    "{}",
]
JSON_NOISE = [*"{}[]\",:\\'0-+.e /\t\r\x00\x0b\xa0\ufeff"]
JSON_NOISE += ["NaN", "null", "/**/", '"id":', ',{"end":null}]']
VALID_CSV_LINES = [
    '1,2026-01-01,"a,""b""",n',
    '"-7","",,\\',
    "9223372036854775807, , é ,📦",
]
CSV_NOISE = [*'",, 0-+.\\\x00', '""', '","']


def generate_corrupted_lines(
    valid_lines: list[str], noise: list[str], count: int
) -> list[str]:
    rng, lines = random.Random(7), list(valid_lines)
    for _ in range(count):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            pos = rng.choice([rng.randrange(len(line) + 1), len(line)])
            line = (
                line[:pos]
                + rng.choice(["", *noise])
                + line[pos + rng.choice([0, 1, 4]) :]
            )
        lines.append(line)
    return lines


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def in_utf8(value: object) -> object:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return (
        value.encode("utf-8", "replace").decode() if isinstance(value, str) else value
    )


def fits_bigint(value: object) -> bool:
    return value is None or (type(value) is int and -(2**63) <= value < 2**63)


def expected_json_row(line: str) -> tuple:
    members = parse_json_object(line)
    if members is None:
        return (*REJECTED_FIELDS, "bad_json")
    id, *texts = (in_utf8(members.get(name)) for name in ("id", "dt", "label", "note"))
    matches_schema = fits_bigint(id) and all(
        isinstance(text, str | None) for text in texts
    )
    return (id, *texts, None) if matches_schema else (*REJECTED_FIELDS, "bad_type")


def expected_csv_row(line: str) -> tuple:
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        fields = []
    # Python accepts quotes inside unquoted fields, so re-serialize each field to detect them.
    remaining = line
    for field in fields:
        must_quote = remaining.startswith('"') or '"' in field
        serialized = '"' + field.replace('"', '""') + '"' if must_quote else field
        if not remaining.startswith(serialized):
            return (*REJECTED_FIELDS, "bad_shape")
        remaining = remaining[len(serialized) + 1 :]
    if len(fields) != 4:
        return (*REJECTED_FIELDS, "bad_shape")
    id, *texts = (field or None for field in fields)
    if id and not (id.removeprefix("-").isdigit() and fits_bigint(int(id))):
        return (*REJECTED_FIELDS, "bad_id")
    return (id and int(id), *texts, None)


def make_lines_df(frame, file_path: str, texts: list[str]):
    return frame(
        [(file_path, i, text) for i, text in enumerate(texts, 1)], LINES_SCHEMA
    ).repartition(4)


def test_parse_json_matches_strict_parser(frame):
    texts = generate_corrupted_lines(VALID_JSON_LINES, JSON_NOISE, 20_000)
    parsed_rows = records.parse_json(
        make_lines_df(frame, "f.json", texts), LANDED_RECORD_SCHEMA
    ).collect()
    assert {texts[row.line_no - 1]: row[2:7] for row in parsed_rows} == {
        text: expected_json_row(text) for text in texts
    }
    assert min(Counter(row.reject_reason for row in parsed_rows).values()) > 100


def test_json_member_types_match_strict_parser(frame):
    texts = generate_corrupted_lines(VALID_JSON_LINES, JSON_NOISE, 5_000)
    objects_df = records.parse_json_objects(make_lines_df(frame, "f.json", texts))
    types_df = objects_df.select(
        "line_no", F.inline(json_lines.member_types(F.col("members")))
    )
    assert row_counts(types_df) == Counter(
        (line_no, in_utf8(key), JSON_TYPE_NAMES.get(type(value), "number"))
        for line_no, text in enumerate(texts, 1)
        for key, value in (parse_json_object(text) or {}).items()
    )


def test_fallback_json_parser_matches_strict_parser():
    for text in generate_corrupted_lines(VALID_JSON_LINES, JSON_NOISE, 20_000):
        members = large_json.parse_top_level_members(text)
        expected = parse_json_object(text)
        assert (members is None) == (expected is None)
        assert set(members or ()) == set(map(in_utf8, expected or ()))


def test_parse_json_handles_deeply_nested_and_large_objects(frame):
    nested_array = "[" * 50_000 + "]" * 50_000
    texts = [f'{{"id":1,"x":{nested_array}}}', f'{{"x":{"9" * 1200},"id":1}}']
    texts += [f'{{"{"k" * 60_000}":0,"id":1}}']
    texts += [f'{{"id":{"9" * 1200}}}', f'{{"id":1,"x":{nested_array[1:]}}}']
    parsed_df = records.parse_json(
        make_lines_df(frame, "f.json", texts), LANDED_RECORD_SCHEMA
    ).orderBy("line_no")
    expected = [(1, None)] * 3 + [(None, "bad_type"), (None, "bad_json")]
    assert parsed_df.select("id", "reject_reason").collect() == expected


def test_parse_csv_matches_strict_parser(frame):
    texts = generate_corrupted_lines(VALID_CSV_LINES, CSV_NOISE, 10_000)
    lines_df = make_lines_df(frame, "f.csv", ["id,dt,label,note", *texts])
    parsed_rows = records.parse_csv(lines_df, LANDED_RECORD_SCHEMA).collect()
    assert {texts[row.line_no - 2]: row[2:7] for row in parsed_rows} == {
        text: expected_csv_row(text) for text in texts
    }
    assert min(Counter(row.reject_reason for row in parsed_rows).values()) > 100


def test_long_escaped_values_are_parsed_without_truncation(frame):
    note = 'a"\\,' * 200_000
    csv_line = '"' + note.replace('"', '""') + '"'
    json_line = json.dumps({"note": note})
    for parse, lines_df, reason in (
        (
            records.parse_csv,
            make_lines_df(frame, "f.csv", ["note", csv_line, csv_line[:-1]]),
            "bad_shape",
        ),
        (
            records.parse_json,
            make_lines_df(frame, "f.json", [json_line, json_line[:-2]]),
            "bad_json",
        ),
    ):
        parsed_df = parse(lines_df, LANDED_RECORD_SCHEMA).select(
            "note", "reject_reason"
        )
        assert row_counts(parsed_df) == Counter([(note, None), (None, reason)])


def test_parses_date_double_and_boolean_columns(frame):
    schema = "day DATE, weight DOUBLE, ok BOOLEAN"
    valid_row = (date(2026, 1, 2), 1.5, True, None)
    columns = ["day", "weight", "ok", "reject_reason"]
    lines_df = make_lines_df(
        frame, "f.csv", ["day,weight,ok", "2026-01-02,1.5,true", "2026-1-2,1,true"]
    )
    parsed_df = records.parse_csv(lines_df, schema).select(columns)
    assert row_counts(parsed_df) == Counter([valid_row, (None, None, None, "bad_day")])
    lines_df = make_lines_df(
        frame, "f.json", ['{"day":"2026-01-02","weight":1.5,"ok":true}', '{"ok":1}']
    )
    parsed_df = records.parse_json(lines_df, schema).select(columns)
    assert row_counts(parsed_df) == Counter([valid_row, (None, None, None, "bad_type")])
