"""Generate adversarial test data: copies of the raw tables with corrupted text, hot keys and shuffled rows."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from crashlake.sources.tables import SCHEMAS

NUMERIC_EDGE_CASES = [
    "",
    " ",
    ".",
    "-",
    "n.c.",
    "NaN",
    "Infinity",
    "7d",
    "1.5",
    "3,5,0",
    "1e3",
    "1e999",
    ",5",
    "5.",
]
INTEGER_EDGE_CASES = [
    " -1",
    "-01",
    "+2",
    "\u00a03\t",
    "\u20031\u202f",
    "\x011",
    "1\n",
    "\u0663",
    "002",
]
INTEGER_BOUNDARY_VALUES = [
    "127",
    "128",
    "-129",
    "32768",
    "2147483648",
    "-2147483648",
    "9" * 30,
]
CODE_EDGE_CASES = [
    " #ERREUR",
    "#VALEURMULTI\u00a0",
    "75",
    "2A",
    'é;"x"\n\U0001f697',
    "7:45",
    "24:00",
    "08h30",
    "-5:00",
]
LOCATION_EDGE_CASES = [
    "A 7",
    "N\u00a0104bi",
    "a7",
    "12345",
    "2023-02-30 10:00:00",
    "91, 2",
    "1, 2, 3",
]
EDGE_CASE_STRINGS = [
    None,
    *NUMERIC_EDGE_CASES,
    *INTEGER_EDGE_CASES,
    *INTEGER_BOUNDARY_VALUES,
    *CODE_EDGE_CASES,
    *LOCATION_EDGE_CASES,
]

EDGE_CASE_JSON_VALUES = [
    "null",
    '"3"',
    '"true"',
    "2.0",
    "1e2",
    "-1",
    "-0",
    "[1]",
    "{}",
    '" 1"',
    "2147483648",
    "true",
    '""',
]
EDGE_CASE_JSON_TIMESTAMPS = [
    "2026-02-30T10:00:00Z",
    "2026-03-29T02:30:00.1234567-03:30",
    "2026-05-01 10:00:00Z",
    "2026-05-01T10:00:00",
]

HOT_KEYS = {
    "caracteristiques": ("millesime", "num_acc"),
    "lieux": ("millesime", "num_acc"),
    "vehicules": ("millesime", "num_acc"),
    "usagers": ("millesime", "num_acc"),
    "sensor_hours": ("iu_ac", "t_1h"),
    "sensors": ("geo_point_2d",),
}
_DEDUP_KEYS = {"score_requests": "request_id", "http_calls": "call_id"}


def write_tables(source_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Write a corrupted copy of each table as a directory of three Parquet files."""
    for name in SCHEMAS:
        rng = Random(f"{seed}{name}")
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _DEDUP_KEYS:
            rows = list({row[_DEDUP_KEYS[name]]: row for row in rows}.values())
        hot_key = {key: rows[0][key] for key in HOT_KEYS.get(name, ())}
        for row in rows:
            _corrupt_row(name, row, rng)

        if name in _DEDUP_KEYS:
            rows += [rows[0]] * (len(rows) // 2) + rng.sample(rows, 50)
        elif hot_key:
            max_line_no = max(row.get("line_no", 0) for row in rows)
            sampled_rows = enumerate(
                rng.choices(rows, k=len(rows) // 2), start=max_line_no + 1
            )
            rows += [
                {**row, **hot_key, "line_no": line_no} for line_no, row in sampled_rows
            ]
        rng.shuffle(rows)

        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )


def _corrupt_row(table_name: str, row: dict, rng: Random) -> None:
    for column_ddl in SCHEMAS[table_name].replace("`", "").split(", "):
        name, data_type = column_ddl.split()
        if rng.random() > (0.15 if name in ("body", "raw_line") else 0.02):
            continue
        if data_type == "double":
            row[name] = rng.choice([None, float("nan"), float("inf"), 300.0, 0.0])
        elif data_type == "timestamp_ntz":
            shifted_timestamp = row[name] + timedelta(
                minutes=rng.randint(-60_000, 60_000)
            )
            row[name] = shifted_timestamp.replace(second=0, microsecond=0)
        elif data_type == "string" and (row[name] or "").startswith("{"):
            row[name] = _corrupt_json(row[name], rng)
        elif (
            data_type == "string" and name != "week_file" and table_name != "site_lines"
        ):
            row[name] = rng.choice(EDGE_CASE_STRINGS)
        elif name == "raw_line":
            fields = row[name].split(";")
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_STRINGS) or ""
            row[name] = ";".join(fields)


def _corrupt_json(text: str, rng: Random) -> str:
    members = text.split(",")
    index = rng.randrange(len(members))
    key = members[index].partition(":")[0]
    value = (
        f'"{rng.choice(EDGE_CASE_JSON_TIMESTAMPS)}"'
        if index == 0
        else rng.choice(EDGE_CASE_JSON_VALUES)
    )
    mutated_json = ",".join([*members[:index], f"{key}:{value}", *members[index + 1 :]])
    malformed_variants = [
        f"{text} x",
        f"{text},{text}",
        f"[{text}]",
        f" {text}\n",
        text[:-1],
        text.replace('"', "'"),
        text.upper(),
    ]
    return rng.choice([mutated_json] * 14 + malformed_variants)
