"""Small test corpora. All words, names and addresses are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es st".split(),
    "bb": "sch ung ei ch ge be au ie tz pf lich keit ü ö".split(),
    "cc": "ка ло ми ну ре ст во жи да ры зе по ль ти".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc_order",
    "text_hash",
    "salt",
    "_result",
    "_computed",
    "_own_text_hash",
    "_doc_order",
    "row",
    "others",
    "count",
    "position",
    "group",
    "size",
    "node",
    "line",
    "term",
    "loss",
    "language",
    "first",
    "pool",
    "a.b",
)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate seeded random text in which short words recur frequently."""
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{index}x{len(positions)}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang]) tuples or plain texts, whose index becomes their id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (doc_id, text, *(lang or ["aa"]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return create_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        full_rows,
    ).coalesce(3)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    unsortable_col = create_map(lit(1), lit(2)).alias("map")
    return docs.select(
        "*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS), unsortable_col
    )


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by id and text, with null ids last."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is None,
            row["doc_id"] or 0,
            row.get("text") or "",
        ),
    )


def assert_columns_passed_through(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name and row["map"] == [(1, 2)]
        for row in rows
        for name in COLLIDING_COLUMNS
    )


# Null, empty and blank texts, null and duplicate ids, a duplicate row, a null language, and a text longer than a slice.
EDGE_CASE_ROWS = [
    (-7, None, "aa"),
    (900, "", None),
    (901, " \n\t", "aa"),
    (902, generate_text(902, 80), "aa"),
    (902, generate_text(902, 80), "aa"),
    (903, generate_text(903, 80), None),
    (903, generate_text(904, 80), "aa"),
    (905, generate_text(905, 200_000), "aa"),
    (None, generate_text(906, 80), "aa"),
    (None, None, None),
]
