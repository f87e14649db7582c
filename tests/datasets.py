"""Builders for small test input tables. All transactions and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from txnscore.schema import PCA_COMPONENTS, MODEL_FEATURES, RECORD_COLUMNS
from txnscore.sources.csv_files import HEADER
from txnscore.sources.tables import TABLE_SCHEMAS, table_path

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

Tables = dict[str, list[tuple]]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write every input table as three Parquet files of shuffled rows. Tables not in `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                to_arrow_table(name, rows[part::3]), table_dir / f"part-{part}.parquet"
            )
    return str(data_dir)


def make_edge_case_tables() -> Tables:
    rng = random.Random(7)
    transactions = _make_transactions(rng)
    return {
        "card_transactions": transactions,
        "csv_lines": _make_csv_lines(rng),
        "score_requests": _make_requests(rng),
        "past_scores": _make_past_scores(rng, [row[0] for row in transactions]),
        "run_metrics": _make_run_metrics(rng),
        **make_model_tables(),
    }


def make_tables_without_fraud() -> Tables:
    tables = make_edge_case_tables()
    tables["card_transactions"] = [
        row for row in tables["card_transactions"] if row[-1] != 1
    ]
    tables["csv_lines"] = number_lines(
        "normal.csv", [HEADER, *(make_csv_record(v1=str(value)) for value in range(40))]
    )
    return tables


def make_model_tables() -> Tables:
    rng = random.Random(3)
    nodes = [
        node
        for tree_no in range(30)
        for node in _make_tree(rng, "serving", tree_no, depth=tree_no % 6)
    ]
    nodes += _make_tree(rng, "stump", 0, depth=1) + _make_tree(
        rng, "logit_main", 0, depth=0
    )
    logistic_models = [
        ("logit_main", -1.0, [rng.uniform(-1, 1) for _ in MODEL_FEATURES]),
        ("logit 'steep'", 5.0, [rng.uniform(-300, 300) for _ in MODEL_FEATURES]),
        ("logit_flat", 0.0, [0.0] * len(MODEL_FEATURES)),
    ]
    return {"forest_nodes": nodes, "logistic_models": logistic_models}


def make_csv_record(**overrides: str) -> str:
    """Build a CSV record from valid defaults and the given field overrides."""
    defaults = {
        name: f"{position}.5" for position, name in enumerate(RECORD_COLUMNS)
    } | {"class_label": '"0"'}
    return ",".join((defaults | overrides).values())


def number_lines(file_name: str, lines: list[str]) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def _make_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(420):
        label = rng.choices([0, 1, None, 2, -1], [70, 22, 4, 2, 2])[0]
        row = {
            name: rng.gauss(0.6 if label == 1 and name in MODEL_FEATURES else 0, 1)
            for name in PCA_COMPONENTS
        }
        row |= {
            "v1": round(row["v1"], 1),
            "v5": 0.1,
            "v6": None,
            "v7": None if label == 1 else row["v7"],
            "v8": rng.choice([0.0, -0.0, 1.0]),
            "v13": row["v4"] * 4,
            "v15": -row["v4"],
            "v20": 1e6 + row["v20"],
            "v21": 2.5 if i == 0 else None,
            "v22": 1e7 if i == 1 else row["v22"],
            "v23": row["v23"] if label == 1 else 0.3,
            "time_s": 93_600.0 if i % 3 == 0 else float(rng.randrange(-5000, 172_800)),
            "amount": rng.choice([1.0, -3.5, round(rng.expovariate(0.01), 2)]),
            "class_label": 0 if i < 2 else label,
        }
        if i % 7 == 6:
            row[rng.choice(["time_s", "amount", "v2", "v27"])] = rng.choice(
                NON_FINITE_VALUES
            )
        rows.append(tuple(row[name] for name in RECORD_COLUMNS))
    rows += [*rows[10:20], (None,) * 31, (0.0,) * 30 + (2,), (math.inf,) * 30 + (-1,)]
    return [(3 * i - 40, *row) for i, row in enumerate(rows)]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    doubles = [
        "",
        '""',
        " ",
        " 2.5 ",
        '" 2.5 "',
        "1e+05",
        "-.5E-2",
        "+3.",
        "NaN",
        '"NaN"',
        "Inf",
        "-Inf",
        "1e999",
    ]
    doubles += [
        "nan",
        "-NaN",
        " NaN",
        "NaN ",
        "+Inf",
        "Infinity",
        "1.5d",
        "2f",
        "0x1p3",
        "\t1",
        "1e",
        ".",
        "-",
        "1 2",
    ]
    doubles += ['"1,5"', "€3.2", "−1.0", "٣", "NULL", "\\", "#1", "1_0"]
    labels = [
        "1",
        '"1"',
        "+1",
        "01",
        "2",
        "-1",
        '"1.0"',
        " 1",
        "",
        "١",
        "2147483648",
        "NaN",
    ]
    edge_cases = [
        make_csv_record(**{rng.choice(["time_s", "v9", "amount"]): text})
        for text in doubles
    ]
    edge_cases += [make_csv_record(class_label=text) for text in labels]
    edge_cases += [
        make_csv_record(v9="Inf", v10="", v28="x"),
        make_csv_record(v9="Inf", v10="NaN", class_label="7"),
    ]
    edge_cases += [
        make_csv_record(time_s=text)
        for text in ("\x001", "\x00", '"\x00"', "#1", "\\1", " 1")
    ]
    edge_cases += [
        "",
        "   ",
        "\t",
        HEADER,
        "1,2",
        "," * 30,
        make_csv_record() + ",",
        make_csv_record() + ',7,"held, then released"',
    ]
    edge_cases += [
        make_csv_record() + "," * 35_000,
        make_csv_record() + "," + "trace " * 6000,
        make_csv_record(),
        make_csv_record(),
    ]
    return [
        *number_lines("b.csv", [HEADER, *edge_cases]),
        *number_lines("B.csv", ["", "  ", HEADER, make_csv_record(time_s="-7")]),
        *number_lines("header only.csv", [HEADER]),
        *number_lines(
            "headless.csv", [make_csv_record(time_s="1e9"), make_csv_record(time_s="3")]
        ),
        *number_lines("blank.csv", ["", " "]),
        *number_lines(
            "_ü/../%41+*~@=#?[1].csv", [HEADER, make_csv_record(class_label="1")]
        ),
        *number_lines(
            "ежедневная_выгрузка_платежей_по_картам_за_март_2024.csv",
            [HEADER, make_csv_record(time_s="5")],
        ),
        *number_lines("long " * 60, [HEADER, make_csv_record(time_s="6")]),
        *number_lines("", [HEADER, make_csv_record(time_s="7")]),
        ("early.csv", -1, HEADER),
        ("early.csv", 1, make_csv_record(time_s="8")),
        ("gaps.csv", 300_000, HEADER),
        ("gaps.csv", 300_001, make_csv_record(time_s="1")),
        ("gaps.csv", 9_000_000_000, make_csv_record(time_s="2")),
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    def make_payload(position: int = 0, token: str = "0.5", n_fields: int = 13) -> str:
        return ",".join(
            token if i == position else f"{rng.gauss(0, 1):.1f}"
            for i in range(n_fields)
        )

    tokens = [
        ".5",
        "2.",
        "+1",
        "1E-3",
        " \t1\r\n",
        "\x0b1\x0c",
        "",
        "nan",
        "inf",
        "1e999",
        "-1e999",
        "1.5d",
        "0x1p3",
    ]
    tokens += ['"1"', "−1", "1 2", "\x001", "1 ", "1 ", "٣", "1e", "."]
    payloads = [
        make_payload(position, token) for token in tokens for position in (0, 12)
    ]
    payloads += [
        None,
        "",
        " \n",
        make_payload(n_fields=12),
        make_payload(13, "é" * 32_000, 15),
        make_payload() + ",",
        "0," * 13,
    ]
    payloads += [make_payload() for _ in range(90)]
    # The timestamps cover 02:00 to 02:30 on 6 October 2024, a DST gap in the test session's time zone.
    timestamps = [
        None,
        *(datetime(2024, 10, 6) + timedelta(minutes=25 * step) for step in range(12)),
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    rows = [
        (7 if rng.random() < 0.33 else rng.randrange(60), rng.choice(timestamps), text)
        for text in payloads
    ]
    tied_rows = [
        (100, timestamps[1], text)
        for text in (None, "1," * 13 + "￿", "1," * 13 + "\U0001f600", "0," * 13)
    ]
    return [*rows, *rows[:9], *tied_rows, (101, None, None)]


def _make_past_scores(rng: random.Random, txn_ids: list[int]) -> list[tuple]:
    score_fns = {
        "margin": lambda label: rng.gauss(label == 1, 1),
        "Margin": lambda label: rng.choice([0.0, -0.0, 1.0, 2.0, *NON_FINITE_VALUES]),
        "": lambda label: 0.02,
        "never scored": lambda label: rng.choice(NON_FINITE_VALUES),
        "no fraud": lambda label: None if label == 1 else rng.random(),
        "only fraud": lambda label: rng.random() if label == 1 else math.nan,
    }
    rows = []
    for model_name, score_fn in score_fns.items():
        for _ in range(400 if model_name == "margin" else 60):
            label = rng.choices([0, 1, None, 2], [65, 27, 4, 4])[0]
            txn_id = rng.choices(
                [txn_ids[3], rng.choice(txn_ids), None, 10**12], [33, 61, 3, 3]
            )[0]
            prediction = rng.choices(
                [0.0, 1.0, -0.0, 2.0, None, math.nan], [55, 25, 5, 5, 5, 5]
            )[0]
            rows.append((txn_id, model_name, label, score_fn(label), prediction))
    return rows + rows[::17]


def _make_run_metrics(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2024, 10, 5, 23, 59, 59, 999_999),
        datetime(2024, 10, 6),
        datetime(2024, 10, 6, 2, 15),
    ]
    rows = [
        (
            0 if i % 3 == 0 else rng.randrange(40),
            rng.choice(timestamps),
            rng.choice([5, 10, None]),
            rng.choice(["auroc", "auroc", "AUROC", "aupr"]),
            rng.choice([0.9, 0.9, 0.9, 0.5, rng.random() / 2, *NON_FINITE_VALUES]),
        )
        for i in range(150)
    ]
    return [*rows, *rows[:10], (99, datetime(2025, 1, 1), 7, "auroc", 0.25)]


def _make_tree(
    rng: random.Random, model_name: str, tree_no: int, depth: int
) -> list[tuple]:
    """Build an unbalanced tree with non-contiguous node numbers assigned in level order."""
    nodes, stack = [], [(0, depth)]
    while stack:
        node_no, remaining_depth = stack.pop()
        weights = rng.choice(
            [(0.0, 3.0), (5.0, 0.0), (rng.uniform(1, 9), rng.uniform(1, 9))]
        )
        if remaining_depth == 0 or (node_no and rng.random() < 0.15):
            nodes.append((model_name, tree_no, node_no, -1, -1, -1, 0.0, *weights))
        else:
            left, right = 2 * node_no + 2, 2 * node_no + 1
            split = rng.randrange(len(MODEL_FEATURES)), round(rng.gauss(0, 1), 1)
            nodes.append((model_name, tree_no, node_no, left, right, *split, *weights))
            stack += [(left, remaining_depth - 1), (right, remaining_depth - 1)]
    return nodes
