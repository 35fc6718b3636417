"""A small synthetic test dataset with many edge cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from larder.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, 22, tzinfo=timezone.utc)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The last two sort one way by code point and the other way in UTF-16.
CUISINES = [
    "north",
    "North",
    "north ",
    "",
    'l\'est "\\x"',
    "\N{FULLWIDTH TILDE}",
    "\N{HOT PEPPER}",
]

# Synthetic list literals that are deliberately malformed or unusual.
EDGE_CASE_LITERALS = [
    None,
    "",
    "[]",
    "['']",
    "[salt, oil]",
    "['open",
    "['salt', \"cut off, 'inner'",
    "['ends in a backslash\\",
    "['Salt', 'salt', 'SALT']",
    "['salt', 'salt']",
    "['a|b']",
    "['a', 'b']",
    "['figs, dried', \"baker's yeast\", '12\" it\\'s', 'back\\\\']",
    "['(8 oz.) tofu', ' padded ', 'two\nlines']",
    "['\N{LATIN CAPITAL LETTER E WITH ACUTE}pice', 'e\N{COMBINING ACUTE ACCENT}pice']",
    "['\N{HOT PEPPER}', '\N{FULLWIDTH TILDE}']",
    repr(["x'\"" * 4000]),
    repr([f"rare {i}" for i in range(150)]),
]

# Synthetic CSV lines that are deliberately malformed or unusual, each with its expected status.
EDGE_CASE_LINES = [
    (f"{BOM},id,cuisine,ingredients\r", "skipped"),
    (",id,cuisine,ingredients", "skipped"),
    (None, "skipped"),
    ("", "skipped"),
    ("\r", "skipped"),
    (BOM, "skipped"),
    ('"","id","cuisine","ingredients"', "bad_number"),
    (f"{BOM}1,9001,north,['salt']\r", "good"),
    (f"{BOM}{BOM}1,9002,north,['salt']", "bad_number"),
    ("1,9003,north,['salt']\r\r", "good"),
    ('"+2","-009004",""," padded \\"', "good"),
    ('3,9005,,"[""baker\'s yeast"", \'a\rb\']"', "good"),
    ('4,9006,"""",', "good"),
    ("-9223372036854775808,9223372036854775807,north,[]", "good"),
    ("5,9223372036854775808,north,[]", "bad_number"),
    (",9007,north,[]", "bad_number"),
    ("6, 9008,north,[]", "bad_number"),
    ("6,9009.0,north,[]", "bad_number"),
    ("\N{ARABIC-INDIC DIGIT SEVEN},9010,north,[]", "bad_number"),
    ("7,9011,north", "bad_field_count"),
    ("7,9012,north,['salt', 'oil']", "bad_field_count"),
    ("just words", "bad_field_count"),
    ("8,9013,north,\"['salt', 'oi", "bad_quoting"),
    ('8,9014,no"rth,[]', "bad_quoting"),
    ('8,9015,"north"x,[]', "bad_quoting"),
    ('8,9016,north,"[]""', "bad_quoting"),
]


def write_table(
    data_dir: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write ``rows`` to ``<name>.parquet``, or to ``file_name`` in a directory of that name."""
    schema = to_arrow_schema(SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    path = data_dir / f"{name}.parquet"
    if file_name is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= file_name
    pq.write_table(table, path)


def _generate_recipes(
    rng: random.Random, count: int
) -> list[tuple[str | None, str | None]]:
    """Generate skewed (cuisine, ingredient list literal) pairs.

    About a third share one ingredient list; most others have ingredients correlated with cuisine.
    """
    recipes = [
        (cuisine, literal)
        for literal in EDGE_CASE_LITERALS
        for cuisine in ("north", None)
    ]
    recipes += [("only hot", "['oil', 'salt']")] * 12
    while len(recipes) < count:
        cuisine_index = min(
            rng.randrange(len(CUISINES)), rng.randrange(len(CUISINES) + 3)
        )
        random_value = rng.random()
        if random_value < 0.35:
            hot_key_literal = rng.choice(["['salt', 'oil']", "['OIL','salt']"])
            recipes.append((CUISINES[cuisine_index], hot_key_literal))
        elif random_value < 0.45:
            recipes.append(rng.choice(recipes))
        else:
            cuisine_ingredients = [
                f"spice {3 * cuisine_index + rng.randrange(6)}" for _ in range(3)
            ]
            common_ingredients = [
                f"staple {rng.randrange(25)}" for _ in range(rng.randrange(4))
            ]
            recipes.append(
                (
                    CUISINES[cuisine_index],
                    repr(cuisine_ingredients + common_ingredients),
                )
            )
    rng.shuffle(recipes)
    return recipes


def _format_csv_line(*fields: object) -> str:
    return ",".join(
        "" if f is None else '"' + str(f).replace('"', '""') + '"' for f in fields
    )


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return START + timedelta(hours=rng.randrange(30))

    ids = rng.sample(range(-(2**40), 2**40), 360)
    recipes = [
        (recipe_id, i % 340, *recipe)
        for i, (recipe_id, recipe) in enumerate(
            zip(ids, _generate_recipes(rng, 360), strict=True)
        )
    ]

    lines = [line for line, _ in EDGE_CASE_LINES]
    for row_index, (cuisine, literal) in enumerate(_generate_recipes(rng, 200)):
        recipe_id = rng.choice([rng.choice(ids), rng.randrange(300)])
        lines.append(_format_csv_line(row_index, recipe_id, cuisine, literal))
    file_names = ["", "../_100% \N{HOT PEPPER}.csv", "long " * 80]
    upload_lines = [
        (i, file_names[i % 3], START - timedelta(days=i % 3 // 2), i + 1, line)
        for i, line in enumerate(lines + lines[-5:])
    ]

    messages = [
        (
            i,
            rng.randrange(150),
            random_timestamp() if i % 9 else None,
            random_timestamp(),
            *recipe,
        )
        for i, recipe in enumerate(_generate_recipes(rng, 200))
    ]
    feed = messages + rng.choices(messages, k=30)
    rng.shuffle(feed)

    labels = [*CUISINES, None]
    predicted_labels = [*labels, "never true"]
    predictions = [
        ("mixed", rng.choice(labels), rng.choice(predicted_labels)) for _ in range(300)
    ]
    predictions += [("constant", rng.choice(CUISINES), "north") for _ in range(30)]
    predictions += [("one/class", "north", rng.choice(CUISINES[:3])) for _ in range(10)]
    predictions += [("unjudged", None, "north"), ("", "north", "north")]

    texts = [None, "", "12 34", "Caf\N{LATIN SMALL LETTER E WITH ACUTE} it's x2y"]
    documents = [(doc_id, text, "north") for doc_id, text in enumerate(texts)]
    documents += [
        (recipe_id, literal, cuisine)
        for recipe_id, _, cuisine, literal in recipes[:120]
    ]

    blocked_lists = [
        ["oil", "salt"],
        ["oil", "salt"],
        ["salt", "oil"],
        ["a|b"],
        ["A", "B"],
    ]
    blocked_lists += [["salt", None], [], None]
    return {
        "recipes": recipes,
        "upload_lines": upload_lines,
        "recipe_feed": feed,
        "guess_log": [
            (i, model, random_timestamp(), *pair)
            for i, (model, *pair) in enumerate(predictions)
        ],
        "training_picks": [
            (recipe_id, START)
            for recipe_id in [*ids[:90], *[ids[0]] * 50, None, None, 5, 5]
        ],
        "blocked_lists": list(enumerate(blocked_lists)),
        "documents": documents,
    }
