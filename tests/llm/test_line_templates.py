"""Tests for removing lines whose template recurs across texts. All names and numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_passed_through,
    documents,
    generate_text,
    collect_sorted_rows,
    with_colliding_columns,
)
from tests.support import sorted_tuples
from vadose.llm.line_templates import (
    TemplateRules,
    drop_template_lines,
    find_recurring_lines,
)


def reference_recurring_lines(texts: list[str], rules: TemplateRules) -> list[tuple]:
    """Compute the expected (document, line number, template) tuples in plain Python, per prefix-tree leaf."""
    lines_by_pattern = defaultdict(list)
    for doc_index, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            masked = [re.sub(r".*\d.*", "<*>", token) for token in line.split()]
            if len(masked) >= rules.min_tokens:
                lines_by_pattern[
                    tuple(masked if set(masked) != {"<*>"} else line.split())
                ].append((doc_index, line_number))
    support, templates = Counter(), defaultdict(list)
    for pattern, locations in lines_by_pattern.items():
        for field in enumerate(pattern):
            support[len(pattern), pattern[: rules.depth], field] += len(
                {texts[doc_index] for doc_index, _ in locations}
            )
    for pattern, locations in lines_by_pattern.items():
        counts = [
            support[len(pattern), pattern[: rules.depth], field]
            for field in enumerate(pattern)
        ]
        support_cutoff = sorted(counts)[
            -(rules.depth + math.ceil(rules.similarity * (len(pattern) - rules.depth)))
        ]
        templates[
            " ".join(
                token if 2 * count > support_cutoff else "<*>"
                for token, count in zip(pattern, counts)
            )
        ] += locations
    return sorted(
        (*location, template)
        for template, locations in templates.items()
        if len({texts[doc_index] for doc_index, _ in locations}) >= rules.min_texts
        for location in locations
    )


def test_templates_match_reference(spark, like_a_cluster, monkeypatch):
    # Only the leaves that start with the most common tokens exceed this size threshold.
    monkeypatch.setattr("vadose.llm.line_templates.CROWDED_LEAF_TOKENS", 120)
    rng = random.Random(3)
    rules = TemplateRules(min_texts=3)

    def generate_line() -> str:
        return " ".join(
            rng.choices(
                "a b c d e 7 v2".split(), [20, 8, 2, 1, 1, 2, 2], k=rng.randint(1, 6)
            )
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(120)]
    texts += texts[:10]
    expected = reference_recurring_lines(texts, rules)
    assert 100 < len(expected) < 500
    result = find_recurring_lines(documents(spark, texts), rules)
    assert (
        sorted_tuples(result.select("doc_order", "line_number", "template")) == expected
    )


def test_masks_variable_fields_and_preserves_prose(spark):
    bodies = [
        f"It is {generate_text(n, 8)}\r\n\nYes.\n{n} {n + 1} {n + 2}" for n in range(8)
    ]
    texts = [
        f"Posted by {'x' * (n + 1)} on 2024-01-0{n} in  the forum\n{body}\n\tAll rights reserved."
        for n, body in enumerate(bodies)
    ]
    duplicates = [generate_text(99, 30)] * 9
    rows = collect_sorted_rows(
        drop_template_lines(documents(spark, texts + duplicates))
    )
    assert [row["text"] for row in rows] == bodies + duplicates
    assert [row["removed_lines"] for row in rows] == [2] * 8 + [0] * 9
    assert rows[3]["removed_templates"] == [
        "All rights reserved.",
        "Posted by <*> on <*> in the forum",
    ]


def test_removes_short_boilerplate_but_keeps_coincidental_repeats(
    spark, like_a_cluster
):
    # "Yes." appears in more texts than "Advert", but is also a frequent word. Each "Step" line has a unique number.
    bodies = [
        f"{generate_text(n, 90)}{' yes' * 5}\n{'Yes.' if n < 12 else f'Title{n}'}\nStep {n}"
        for n in range(150)
    ]
    footers = (
        ["\nRead  more"] * 50 + ["\nAdvert" * 3] * 11 + ["\nPage 1"] * 5 + [""] * 84
    )
    bodies += [generate_text(-1, 20_000)] + ["advert " * 50 + "\nOnly here"] * 40
    texts = [body + footer for body, footer in zip(bodies, footers)] + bodies[150:]
    rows = collect_sorted_rows(drop_template_lines(documents(spark, texts)))
    assert [row["text"] for row in rows] == bodies
    assert [rows[n]["removed_templates"] for n in (0, 50, 61)] == [
        ["Read more"],
        ["Advert"],
        ["Page 1"],
    ]


def test_removes_footer_from_texts_without_spaces(spark):
    rng = random.Random(5)
    characters = [chr(0x4E00 + n) for n in range(500)]
    bodies = ["".join(rng.choices(characters, k=400)) for _ in range(8)]
    texts = [f"{body}\n版权所有，未经许可不得转载。" for body in bodies[:5]] + bodies[
        5:
    ]
    assert [
        row["text"]
        for row in collect_sorted_rows(drop_template_lines(documents(spark, texts)))
    ] == bodies


def test_handles_edge_case_rows_and_keeps_lines_in_first_document(spark):
    notice = "This page uses cookies."
    pages = [
        (doc_id, f"{notice}\n{generate_text(n, 9)}")
        for n, doc_id in enumerate([10, 11, 11, None])
    ]
    pages += [(12, f"{notice}\n{notice}")] * 2
    docs = with_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, *pages]))
    rows = collect_sorted_rows(drop_template_lines(docs, keep_first=True))
    expected = [
        *EDGE_CASE_ROWS,
        pages[0],
        (11, generate_text(1, 9)),
        (11, generate_text(2, 9)),
        (None, generate_text(3, 9)),
        (12, ""),
        (12, ""),
    ]
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        row[:2] for row in expected
    )
    assert_columns_passed_through(rows)
    assert drop_template_lines(documents(spark, [])).isEmpty()


def test_near_duplicate_text_is_kept_once_or_left_intact_with_spare_copies(spark):
    shared_text = "\n".join(generate_text(n, 80) for n in range(9))
    endings = [f"End{'x' * n}" for n in range(6)]
    texts = [f"{shared_text}\n{ending}" for ending in endings]
    rows = collect_sorted_rows(drop_template_lines(documents(spark, texts)))
    assert [(row["text"], row["removed_lines"]) for row in rows] == [
        (texts[0], 0),
        *((ending, 9) for ending in endings[1:]),
    ]
    assert [
        row["text"]
        for row in collect_sorted_rows(
            drop_template_lines(documents(spark, texts), spare_copies=True)
        )
    ] == texts
