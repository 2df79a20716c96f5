import random
from collections import defaultdict

from shelfgap.llm import queries
from shelfgap.llm.line_dedup import build_keep_bitmaps, remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_documents,
    make_documents_df,
    normalize_rows,
    sha256,
)

FOOTER = "All rights are reserved here"


def expected_deduplicated_lines(rows):
    def normalize_line(line):
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    survivor_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    return [
        [
            line
            for line in text.split("\n")
            if survivor_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        for doc_id, text in rows
    ]


def test_line_shared_by_three_documents_is_kept_only_in_highest_doc_id(spark):
    two_doc_line = "This line is in two documents only"
    rows = [
        (
            1,
            f"{FOOTER}\nshort\n\t{FOOTER.upper()} \r\n{two_doc_line}\n{two_doc_line}\n",
        ),
        (2, FOOTER),
        (3, f"short\n{FOOTER}\n{FOOTER}\n{two_doc_line}"),
        (4, "short"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert {
        row.doc_id: [tuple(run) for run in row.keep]
        for row in build_keep_bitmaps(docs_df).collect()
    } == {
        1: [(1, 2), (3, 6)],
        2: [],
    }
    assert_documents(
        remove_repeated_lines(docs_df),
        docs_df,
        [(1, f"short\n{two_doc_line}\n{two_doc_line}\n"), (2, ""), *rows[2:]],
    )


def test_dedup_keys_lowercase_only_ascii_and_count_code_points(spark):
    rows = [
        (1, "É" + "x" * 20),
        (2, "é" + "x" * 20),
        (3, "é" + "X" * 20),
        (4, "\u00a0é" + "x" * 20),
    ]
    rows += [(doc_id, "😀" * 19 + "\n" + "😀" * 20) for doc_id in (5, 6, 7)]
    docs_df = make_documents_df(spark, rows)
    assert_documents(
        remove_repeated_lines(docs_df),
        docs_df,
        [*rows[:4], (5, "😀" * 19), (6, "😀" * 19), rows[-1]],
    )


def test_dedup_matches_brute_force_on_skewed_lines_long_texts_and_edge_cases(
    spark, many_partitions
):
    rng = random.Random(1)
    pool = (
        [FOOTER] * 300
        + [f"Line number {number} of the shared pool" for number in range(600)]
        + ["", "short"]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randint(1, 6))))
        for doc_id in range(1, 800)
    ]
    rows += [
        (0, f"{FOOTER}\nA line that only one long text has\n" * 50_000),
        *EDGE_CASE_ROWS,
    ]
    valid_rows = [row for row in rows if row[0] is not None]
    expected = [
        (doc_id, text and "\n".join(lines))
        for (doc_id, text), lines in zip(
            valid_rows, expected_deduplicated_lines(normalize_rows(rows))
        )
    ]
    docs_df = make_documents_df(spark, rows)
    assert_documents(remove_repeated_lines(docs_df), docs_df, expected)


def test_empty_input_returns_no_rows(no_documents):
    assert_documents(remove_repeated_lines(no_documents), no_documents, [])


def test_plan_has_one_range_shuffle_and_no_python_udfs(spark):
    plan = (
        build_keep_bitmaps(make_documents_df(spark, [(1, FOOTER)]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange rangepartitioning") == 1
    assert (
        "hashpartitioning(hash_high" not in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )


def test_repeated_line_report_matches_brute_force(spark, data_dir, standard_texts):
    rows = list(standard_texts.items())
    expected = [
        (
            doc_id,
            text.count("\n") + 1,
            text.count("\n") + 1 - len(lines),
            sha256("\n".join(lines)),
        )
        for (doc_id, text), lines in zip(rows, expected_deduplicated_lines(rows))
    ]
    assert_same_rows(queries.repeated_line_report(spark, data_dir).collect(), expected)
