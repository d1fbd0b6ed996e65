"""Small copies of the source tables with skewed keys, many nulls and malformed strings.

All edge-case values and corrupted lines below are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_NUMERALS = [
    *[
        "\t3\n",
        "\x0b1\x0c",
        "-0",
        "+0",
        "007",
        "1.",
        ".5",
        "-.5E+1",
        "1e-400",
        "9223372036854775807",
    ],
    *[
        "9223372036854775808",
        "1e999",
        "Infinity",
        "nan",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "\x012",
        "1 2",
        "-",
        ".",
        "e5",
    ],
    *["\u00a02", "\u0663", "", " "],
]
EDGE_CASE_CATEGORIES = [
    "",
    " ",
    "null",
    "NA",
    "it's",
    "back\\slash",
    "\uff5e",
    "\U0001f600",
    "\u00e9",
    "e\u0301",
    "x" * 6000,
]
LINE_CORRUPTORS = [
    lambda line: "",
    lambda line: "  \t",
    lambda line: line + ",",
    lambda line: line + '"',
    lambda line: "#" + line,
    lambda line: " " + line,
    lambda line: line[: len(line) // 2],
    lambda line: line.rpartition(",")[0] + ',"No',
    lambda line: line.rpartition(",")[0] + ',"No" ',
    lambda line: line.rpartition(",")[0] + ',"""a"",\\"',
    lambda line: line.rpartition(",")[0] + ',"NA"',
    lambda line: line.rpartition(",")[0] + ',""',
    lambda line: "," * 20,
    lambda line: "id,, 1 ,,,99999999999999999999" + "," * 15,
    lambda line: "id,, 1 ,,,+7" + "," * 13 + " 1e2 , ,",
]


def _corrupt_row(
    row: dict,
    draw: random.Random,
    replacements: list[str],
    protected_columns: tuple[str, ...],
) -> dict:
    for column, value in row.items():
        if column not in protected_columns and draw.random() < 0.08:
            row[column] = (
                draw.choice([None, draw.choice(replacements)])
                if isinstance(value, str)
                else None
            )
    return row


def _corrupt_accounts(rows: list[dict], draw: random.Random) -> list[dict]:
    for index, row in enumerate(rows):
        _corrupt_row(
            row, draw, EDGE_CASE_NUMERALS, ("id", "default_payment_next_month")
        )
        if index % 3 == 0:
            row.update(branch_id=1, limit_balance=80000.1)
        elif index % 50 == 1:
            row.update(
                branch_id=-5, **{f"pay_amt_{month}": 0.1 for month in range(1, 7)}
            )
        elif index % 50 == 2:
            row.update(branch_id=-6, limit_balance=1234.565)
        elif index % 50 == 4:
            row.update(branch_id=1000 + index, id=-row["id"])
    return rows


def _corrupt_applications(rows: list[dict], draw: random.Random) -> list[dict]:
    rows_by_id = {
        row["application_id"]: _corrupt_row(
            row, draw, EDGE_CASE_NUMERALS, ("application_id", "received_at")
        )
        for row in rows
    }
    rows = list(rows_by_id.values())
    return rows + rows[:1] * 100 + rows[::7]


def _corrupt_scenarios(rows: list[dict], draw: random.Random) -> list[dict]:
    return [
        *rows,
        dict.fromkeys(rows[0]) | {"scenario": ""},
        rows[0] | {"scenario": "no bills", "bill_factor": 0.0},
    ]


def _corrupt_subscriber_row(row: dict, draw: random.Random) -> dict:
    _corrupt_row(row, draw, EDGE_CASE_CATEGORIES, ("update_id", "received_at"))
    if draw.random() < 0.1:
        row["total_charges"] = draw.choice(
            [text for text in EDGE_CASE_NUMERALS if len(text) < 19]
        )
    return row


def _corrupt_subscribers(rows: list[dict], draw: random.Random) -> list[dict]:
    rows = [_corrupt_subscriber_row(row, draw) for row in rows]
    return (
        rows
        + rows[:1] * 400
        + [row | {"customer_id": "SHOP-DEMO"} for row in rows[::5]]
    )


def _corrupt_updates(rows: list[dict], draw: random.Random) -> list[dict]:
    rows = list(
        {row["update_id"]: _corrupt_subscriber_row(row, draw) for row in rows}.values()
    )
    for row in rows[::3]:
        row.update(customer_id="SHOP-DEMO", changed_at=rows[-1]["changed_at"])
    return rows + rows[::4]


def _corrupt_csv_lines(rows: list[dict], draw: random.Random) -> list[dict]:
    headers = {
        row["file_name"]: row["line_text"] for row in rows if row["line_no"] == 1
    }
    for row in rows:
        if row["line_no"] > 1 and draw.random() < 0.3:
            row["line_text"] = draw.choice(LINE_CORRUPTORS)(row["line_text"])
        elif draw.random() < 0.05:
            row["line_text"] = draw.choice(list(headers.values()))
        row["file_name"] = row["file_name"].replace("export_", "north+south 100% a=")
    return rows


TABLE_CORRUPTORS: dict[str, Callable[[list[dict], random.Random], list[dict]]] = {
    "credit_accounts": _corrupt_accounts,
    "credit_applications": _corrupt_applications,
    "credit_scenarios": _corrupt_scenarios,
    "subscribers": _corrupt_subscribers,
    "subscriber_updates": _corrupt_updates,
    "subscriber_csv_lines": _corrupt_csv_lines,
}


def _write_parquet_parts(table: pa.Table, output_dir: Path, files: int) -> None:
    output_dir.mkdir()
    for part in range(files):
        pq.write_table(
            table.take(pa.array(range(part, len(table), files), pa.int64())),
            output_dir / f"{part}.parquet",
        )


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    """Write a corrupted copy of each table, split across files to exercise the merging of partial results."""
    for name, corrupt in TABLE_CORRUPTORS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = corrupt(table.to_pylist(), random.Random(name))
        _write_parquet_parts(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            files=3,
        )
    return str(target_dir)


def write_first_rows(source_dir: str, target_dir: Path, rows: int) -> str:
    """Copy the first ``rows`` rows of each table to ``target_dir``."""
    for name in TABLE_CORRUPTORS:
        _write_parquet_parts(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, rows),
            target_dir / f"{name}.parquet",
            files=1,
        )
    return str(target_dir)
