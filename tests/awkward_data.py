"""Generate edge-case test tables. All values, including the corrupted text, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from larder.layout import STANDARD_LAYOUT
from larder.models.features import FEATURES
from larder.nutrients import NUTRIENTS

DUMP_COLUMNS = list(
    dict.fromkeys(
        [
            *STANDARD_LAYOUT.columns,
            *sorted(STANDARD_LAYOUT.list_columns),
            "quantity",
            "ingredients_text",
            "no_nutrition_data",
        ]
    )
)

TEXTS = [
    *(
        None,
        "",
        " ",
        "???",
        "-",
        "null",
        "\\N",
        "NULL",
        '""',
        '"',
        "_",
        '"Bio"',
        "_Bio_",
        'x,"y',
        "#1",
        "\\",
        'a\\"',
    ),
    *(
        "Jus (bio)",
        " (Choco).",
        "\\Thé\\",
        "The\u0301",
        "a\u00a0",
        "a",
        "A",
        " a ",
        "ｚ",
        "🍎",
        "\ufeffa",
        "it's",
    ),
    *(
        "a\tb",
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
        "\n",
        "nul\0",
        "\0",
        "line\u2028sep",
        "long " * 3000,
    ),
]
CODES = [
    None,
    "",
    "?",
    "0012",
    "12",
    " 12",
    "12.",
    "1,2",
    "1,1",
    '1"',
    "1_",
    "ｚ1",
    "🍎",
    *map(str, range(100, 130)),
]
NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-0",
        "-5",
        "+3",
        ".5",
        "5.",
        "1e-05",
        "1E3",
        " 7 ",
        "007",
        "12.25",
        "1e-999",
    ),
    *(
        "1e999",
        "-1e999",
        "NaN",
        "Infinity",
        "n/a",
        "12,5",
        "<3",
        "1d",
        "1f",
        "0x10",
        ".",
        "-",
        "1e",
        "5\n",
        "5\t",
    ),
    *("５", "5\u00a0", "1_000", "- 5", '"5"'),
]
INTEGERS = [
    None,
    "",
    "1",
    " 4 ",
    "+2",
    "-3",
    "004",
    "4.0",
    "1e0",
    *map(str, (2**31 - 1, 2**31, -(2**31))),
    "x",
    "4\n",
]
TIMES = [
    *(
        None,
        "",
        "2021-03-04T05:06:07Z",
        " 2021-03-04T05:06:07Z ",
        "2019-12-31T23:59:59Z",
        "2024-02-29T00:00:00Z",
    ),
    *(
        "2021-03-28T02:30:00Z",
        "1582-10-10T00:00:00Z",
        "2021-03-04",
        "2023-02-29T00:00:00Z",
        "2021-02-30T05:06:07Z",
    ),
    *(
        "2021-03-04T24:00:00Z",
        "2016-12-31T23:59:60Z",
        "2021-3-4T5:6:7Z",
        "2021-03-04 05:06:07Z",
        "1614834367",
    ),
    *(
        "2021-03-04T05:06:07",
        "2021-03-04T05:06:07+01:00",
        "2021-03-04t05:06:07z",
        "2021-03-04T05:06:07Z\n",
    ),
]
OTHER_GRADES = [
    None,
    None,
    None,
    "",
    "?",
    "unknown",
    "not-applicable",
    "B",
    "a\u00a0",
    "(b)",
]
TAGS = [
    None,
    "",
    "en:salt",
    "en:Salt",
    "en:salt\u00a0",
    "é",
    "e\u0301",
    "ｚ",
    "🍎",
    *(f"en:tag-{n}" for n in range(12)),
]
TAGS_BY_TABLE = {
    "brands_infos": [
        "tavrelune",
        "ozkaret",
        "Ozkaret",
        *(f"brand-{n}" for n in range(60)),
    ],
    "origins": ["en:france", "en:italy", "en:european-union", "en:France"],
    "purchase_places": ["France", "france"],
}
NUM_PRODUCTS = 300


def write_edge_case_tables(output_dir: Path) -> None:
    """Write a deterministic dump, dump lines and catalog tables to `output_dir`."""
    rng = random.Random(7)
    tables = {
        "product_dump": _generate_dump(rng),
        "dump_lines": _generate_dump_lines(rng),
        **_generate_catalog_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _make_arrow_table(rows: list[dict], columns, **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema([(name, types.get(name, pa.string())) for name in columns])
    )


def _generate_graded_amounts(rng: random.Random) -> tuple[str | None, dict[str, float]]:
    """Generate nutrient amounts with many ties, and a grade that is mostly predictable from them."""
    amounts = {name: rng.randrange(40) / 2 for name in FEATURES} | {
        "energy_kcal_100g": rng.randrange(0, 450, 50)
    }
    score = amounts["sugars_100g"] + amounts["fat_100g"] + rng.uniform(-4, 4)
    grade = "abcde"[min(4, max(0, int(score - 5) // 6))]
    return (grade if rng.random() < 0.65 else rng.choice(OTHER_GRADES)), amounts


def _generate_dump(rng: random.Random) -> pa.Table:
    list_items = [
        "a",
        " a",
        "a.",
        "A",
        "",
        " ",
        "?",
        'b"',
        "b_",
        "é",
        "en:salt",
        "x\ny",
    ]
    values_by_kind = {
        "text": TEXTS,
        "number": NUMBERS + [None] * 40,
        "integer": INTEGERS,
        "time": TIMES,
    }

    def generate_value(column: str) -> str | None:
        kind = STANDARD_LAYOUT.kind(column).value
        if kind == "list":
            return rng.choice(
                [None, ",".join(rng.choices(list_items, k=rng.randrange(6)))]
            )
        return rng.choice(values_by_kind[kind])

    rows = [{}, {}]
    for _ in range(120):
        grade, amounts = _generate_graded_amounts(rng)
        valid_amounts = {
            name: str(amount) for name, amount in amounts.items() if rng.random() < 0.85
        }
        rows.append(
            {name: generate_value(name) for name in DUMP_COLUMNS} | valid_amounts
        )
        rows[-1] |= {"code": rng.choice(CODES), "nutriscore_grade": grade}
    # Add exact duplicates, and near-duplicates that differ in a single column.
    rows += [rows[5]] * 10 + [
        rng.choice(rows) | {name: generate_value(name)}
        for name in rng.sample(DUMP_COLUMNS, 50)
    ]
    rng.shuffle(rows)
    return _make_arrow_table(rows, DUMP_COLUMNS)


def _generate_dump_lines(rng: random.Random) -> pa.Table:
    fields = [text for text in TEXTS + CODES if text is not None and "\t" not in text]

    def generate_tsv(header: str, num_rows: int) -> list[str]:
        return [
            header,
            *(
                "\t".join(rng.choices(fields, k=header.count("\t") + 1))
                for _ in range(num_rows)
            ),
        ]

    files = [
        [
            *generate_tsv("code\tproduct_name\tEnergy-KCAL_100g", 30),
            "\t\t",
            "code\tproduct_name\tEnergy-KCAL_100g",
        ],
        generate_tsv("brands_tags\tCODE\textra", 20),
        generate_tsv('code\tid\t\ta.b\t`q`\tÉ\té\tsay "hi"\tfile_id\tit\'s', 5),
        ["code", "", "7", "7"],
        ["code\tproduct_name"],
        generate_tsv("code\ta-b\ta_b\tA_B", 4),
        generate_tsv("barcode\tproduct_name", 3),
        [*generate_tsv("code\turl", 3), "", "1\t2\t3", "1\t2", "1"],
        [""],
    ]
    rows = [
        {"file_id": file_id, "line_no": file_id * 3 + index * 2 - 5, "line_text": text}
        for file_id, lines in enumerate(files)
        for index, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return _make_arrow_table(rows, rows[0], file_id=pa.int64(), line_no=pa.int64())


def _generate_catalog_tables(rng: random.Random) -> dict[str, pa.Table]:
    edge_values = [
        None,
        None,
        None,
        0.0,
        -0.0,
        -3.5,
        5.0,
        5.1,
        100.0,
        100.01,
        900.0,
        3765.6,
        1e-9,
        0.1 + 0.2,
    ]
    products = {}
    for product_id in [-4, 0, *range(2, NUM_PRODUCTS), 2**40]:
        grade, amounts = _generate_graded_amounts(rng)
        products[product_id] = {
            **{
                name: rng.choice(TEXTS)
                for name in (*STANDARD_LAYOUT.tables["product_infos"], "brand_owner")
            },
            **{
                name: rng.choice(edge_values)
                for name in NUTRIENTS
                if rng.random() < 0.25
            },
            **{
                name: rng.choice(edge_values)
                for name in STANDARD_LAYOUT.tables["environmental_infos"]
            },
            **{
                name: rng.choice(edge_values)
                for name in ("iron_100g", "nutriscore_score")
            },
            **{name: amount for name, amount in amounts.items() if rng.random() < 0.85},
            "id": product_id,
            "code": rng.choice(CODES[:30]),
            "nutriscore_grade": grade,
            "environmental_score_grade": rng.choice(
                [*OTHER_GRADES, "a-plus", "a", "f"]
            ),
            "ph_100g": 0.1,
            "cocoa_100g": 1e6 + rng.random(),
            "nitrate_100g": None,
        }

    tables = {}
    for name in (
        "product_infos",
        "nutritional_infos",
        "environmental_infos",
        "nutritional_values",
    ):
        columns = STANDARD_LAYOUT.tables[name]
        numeric_types = {
            column: pa.float64()
            for column in columns
            if STANDARD_LAYOUT.kind(column).value == "number"
        }
        rows = rng.sample(list(products.values()), NUM_PRODUCTS - 15)
        tables[name] = _make_arrow_table(
            rows, ["id", *columns], id=pa.int64(), **numeric_types
        )
    for name in (
        "brands_infos",
        "categories",
        "origins",
        "purchase_places",
        "ingredients",
        "additives",
    ):
        columns = STANDARD_LAYOUT.tables[name]
        # Skew the data so that one tag and one product each account for a large share of the rows.
        tags = TAGS + ["en:salt"] * 10 + TAGS_BY_TABLE.get(name, []) * 3
        product_rows = (
            rng.choices(list(products.values()), k=2 * NUM_PRODUCTS)
            + [products[2]] * 25
        )
        tables[name] = _make_arrow_table(
            [row | {columns[0]: rng.choice(tags)} for row in product_rows],
            ["id", *columns],
            id=pa.int64(),
        )
    return tables
