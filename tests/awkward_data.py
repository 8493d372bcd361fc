"""Small synthetic input tables that cover as many edge cases as possible.

Values are sampled from short lists, so ties, duplicates, nulls and hot keys are common. The landed
lines include deliberately corrupted text.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tarnhouse.schemas import as_struct
from tarnhouse.sources.datasets import SCHEMAS

IDS = [0] * 8 + [None, None, 1, 2, 3, 4, 5, 6, 7, -1, 2**40, 2**63 - 1]
DAYS = ["2026-01-20"] * 6 + [
    "2026-01-01",
    "2026-01-02",
    "2026-01-08",
    "2026-02-02",
    "2026-02-03",
]
MALFORMED_DAYS = [
    None,
    "",
    " 2026-01-07",
    "2026-01-01 ",
    "2026-01-01\n",
    "2026-02-30",
    "2026/01/09",
]
MALFORMED_DAYS += [
    "2026-1-5",
    "2099-12-31",
    "null",
    "NULL",
    "a=b%20+'c",
    "２０２６-01-01",
    "${user}",
]
LABELS = ["a"] * 5 + ["b", "c", "d", "loop", None, "", " ", "A", "null"]
LABELS += ["é", "e\u0301", "📦", "\uffee"]
NOTES = [
    None,
    "",
    "x",
    " padded ",
    'say "hi", \\',
    "two\nlines",
    "cr\rlf\r\n",
    "\t",
    "\\N",
    '""',
]

_SHARED_SCHEMAS = {
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "customer": "c_custkey BIGINT, c_nationkey INT, c_acctbal DOUBLE",
    "nation": "n_nationkey INT, n_name STRING",
    "lineitem": "l_orderkey BIGINT, l_extendedprice DOUBLE, l_discount DOUBLE",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}

_CSV_HEADERS = ["id,dt,label", "label,id", "note,id,label,dt", "id"]
_CSV_HEADERS += ["id,id", "ID,dt", '"id",dt', ""]
_CSV_LINES = [
    "1,2026-01-01,a",
    '"2","","x,""y"""',
    "a,7",
    ",",
    ",,",
    "",
    '""',
    "-0",
    "+1,d,l",
]
_CSV_LINES += [
    '3,d,"open',
    '3,d,a"b',
    '3,d,"a"b',
    " 4,d,l",
    "9223372036854775808,d,l",
    "1.0,d,l",
]
_CSV_LINES += [
    "n,-9223372036854775808, l\\,d",
    "007,d,📦",
    '"""",8,",",""""""',
    "٣,d,l",
]
_JSON_LINES = [
    '{"id":1,"dt":"2026-01-01","label":"a"}',
    "{}",
    ' {"label":"","note":null} ',
    "",
]
_JSON_LINES += [
    '{"id":"1"}',
    '{"id":1.0}',
    '{"id":1e2}',
    '{"id":9223372036854775808}',
    "[{}]",
]
_JSON_LINES += [
    '{"label":7,"label":"last"}',
    '{"label":"first","label":[1]}',
    "null",
    '"text"',
]
_JSON_LINES += [
    '{"id":2} {"id":3}',
    '{"id":2},{"id":3}',
    '{"id":2}]',
    "{'id':2}",
    '{"id":2',
    "7",
]
_JSON_LINES += [
    '{"Label":"x","tags":{"id":"s"},"flag":true,"l\\u0061bel":"\\u00e9\\n\\""}'
]
_JSON_LINES += [
    '{"channel":"web","end":null,"":"","select":"s","line_no":"9","x y":"z"}'
]
_JSON_LINES += ['{"channel":5,"note":"true","dt":"{"}']


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write every input table to `folder`."""
    rng = random.Random(seed)
    tables = (
        _generate_feed_tables(rng)
        | _generate_landing_tables(rng)
        | _generate_catalog_tables(rng)
        | _generate_retail_tables(rng)
    )
    write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> None:
    """Write the given rows with their declared schemas. Other input tables are written empty."""
    for name, ddl in (SCHEMAS | _SHARED_SCHEMAS).items():
        schema = to_arrow_schema(as_struct(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=40)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp near one of the queries' cutoff dates or in a daylight-saving gap."""
    month_day = rng.choice(
        [(1, 1), (1, 22), (2, 1), (2, 12), (2, 15), (2, 26), (3, 1), (3, 8)]
    )
    offset = rng.choice([0, 0, -1, 1, 9000 * 10**6, 86400 * 10**6])
    return datetime(2026, *month_day) + timedelta(microseconds=offset)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_feed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_id() -> int | None:
        return rng.choice(IDS) if rng.random() < 0.8 else rng.randrange(10, 60)

    def generate_day_and_label() -> tuple:
        return rng.choice(DAYS + MALFORMED_DAYS), rng.choice(LABELS)

    batch_ids = [None, *range(40)]
    feed = [
        (
            generate_id(),
            *generate_day_and_label(),
            rng.choice(batch_ids),
            _random_timestamp(rng),
        )
        for _ in range(300)
    ]
    feed = _add_duplicates(rng, feed)

    def generate_manifest(batch_id: int) -> tuple:
        landed_rows = sum(row[3] == batch_id for row in feed)
        day_counts = [
            (
                rng.choice([*DAYS, *MALFORMED_DAYS, "absent"]),
                rng.choice([None, 0, 2, landed_rows]),
            )
        ]
        day_counts += [
            None,
            (rng.choice(DAYS + MALFORMED_DAYS), 2),
            (None, 2),
            (None, None),
        ]
        declared_days = rng.choice(
            [None, [], day_counts[:1], rng.sample(day_counts, 3)]
        )
        declared_rows = rng.choice(
            [landed_rows, landed_rows, landed_rows + 1, max(0, landed_rows - 1), None]
        )
        return (
            batch_id,
            rng.choice(["x", "x", "y", "", None]),
            _random_timestamp(rng),
            declared_rows,
            declared_days,
        )

    ops = ["insert", "insert", "update", "update", "delete", "UPDATE", "heartbeat", ""]
    changes = [
        (
            i,
            generate_id(),
            rng.choice(ops),
            *generate_day_and_label(),
            _random_timestamp(rng),
        )
        for i in range(150)
    ]
    tree = [("a", None, "t1"), ("b", "a", "t1"), ("c", "b", None), ("", "c", "t2")]
    tree += [("d", "unlisted", "t2"), ("loop", "loop", "t3"), ("é", "loop", "")]
    tree += [("idle", "a", "t4")]
    return {
        "plain_rows": _add_duplicates(
            rng, [(generate_id(), rng.choice(LABELS)) for _ in range(100)]
        ),
        "noted_rows": [
            (generate_id(), rng.choice(LABELS), rng.choice(NOTES)) for _ in range(100)
        ]
        + [(None, None, None)],
        "dated_rows": feed,
        "partner_rows": feed,
        "partner_deliveries": [
            (i, "xy"[i % 2], datetime(2026, 1, 1)) for i in range(5, 45)
        ],
        "deliveries": _add_duplicates(
            rng, [generate_manifest(batch_id) for batch_id in range(5, 45)]
        ),
        "row_changes": _add_duplicates(rng, changes),
        "label_tree": tree,
    }


def _generate_landing_tables(rng: random.Random) -> dict[str, list[tuple]]:
    files = {
        f"raw/s/{i}.csv": [header, *_CSV_LINES] for i, header in enumerate(_CSV_HEADERS)
    }
    files |= {f"raw/s/{i}.json": rng.sample(_JSON_LINES, 8) for i in range(5)}
    files |= {
        name: _JSON_LINES for name in ("raw/all.json", "raw/t/all.json", "raw/all.tmp")
    }
    files |= {"raw/reversed.json": _JSON_LINES[::-1], "../_odd name:.csv": ["id", "5"]}
    lines = [
        (path, line_no, text, _random_timestamp(rng))
        for path, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    lines += [
        ("raw/gap.csv", 1, "id", _random_timestamp(rng)),
        ("raw/gap.csv", 7, "1", _random_timestamp(rng)),
    ]
    return {
        "landed_lines": [*lines, ("raw/headless.csv", 2, "id", _random_timestamp(rng))]
    }


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[tuple]]:
    locations = [
        "w/a",
        "w/a/",
        "w/a//",
        "w/a/b",
        "w/ab",
        "w/_%",
        "w/é",
        "/",
        "s3a://w/x",
        None,
    ]
    tables = [
        (
            i,
            "s",
            f"t{i}",
            rng.choice(locations),
            _random_timestamp(rng),
            rng.choice([None, _random_timestamp(rng)]),
        )
        for i in range(40)
    ]
    links = [
        (i, rng.randrange(i)) for i in range(5, 40) for _ in range(rng.randrange(3))
    ]
    links += [(30, 31), (31, 30), (7, 7), (8, None), (9, 99), (99, 9), (35, 31)]
    prefixes = [
        "w/a/",
        "w/a/b/c/",
        "w/a//",
        "w/abc/",
        "w/ab/_temporary/0/",
        "w/_%/",
        "w/xy/",
    ]
    prefixes += ["w/é/", "/", "", "w/", "s3a://w/x/"]
    objects = [
        (
            f"{prefix}{i}{suffix}",
            rng.choice([0, 2**25 - 1, 2**25, 2**32]),
            _random_timestamp(rng),
        )
        for prefix in prefixes
        for i, suffix in enumerate([".parquet", ".parquet", ".parquet.crc", "/"])
    ]
    return {
        "catalog_tables": tables,
        "table_links": _add_duplicates(rng, links),
        "stored_objects": [*objects, ("w/a", 1, _random_timestamp(rng))],
    }


def _generate_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -2.5,
        0.0,
        7.5,
        7.5,
        400000.0,
        400000.5,
    ]
    prices = amounts + [2.0**63, -(2.0**63), 1e300]
    timestamps = [
        None,
        *(_random_timestamp(rng) for _ in range(5)),
        datetime(1999, 12, 31, 23, 59),
    ]
    orders = [
        (
            order_key,
            rng.choice([None, 0, 0, 0, *range(30)]),
            rng.choice(["F", "O", "O", "f", None]),
            rng.choice(prices),
            rng.choice(timestamps),
            rng.choice(["1-URGENT", "📦-ÉTÉ ", "2", "", None]),
        )
        for order_key in range(120)
    ]
    nation_keys = [None, 0, 1, 2, 9]
    line_items = [
        (rng.randrange(130), rng.choice(amounts), rng.choice(amounts))
        for _ in range(300)
    ]
    events = [
        (rng.randrange(20), rng.choice(timestamps), rng.choice(IDS), rng.choice(LABELS))
        for _ in range(300)
    ]
    return {
        "orders": orders,
        "customer": [
            (i, rng.choice(nation_keys), rng.choice(amounts)) for i in range(-3, 25)
        ],
        "nation": [(0, "north"), (1, "south"), (2, "west")],
        "lineitem": _add_duplicates(rng, line_items),
        "events": _add_duplicates(rng, events),
    }
