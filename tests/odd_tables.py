"""Builders for a small edge-case archive and an empty archive. Posts, accounts and malformed records are synthetic."""

import csv
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
LINE_COLUMNS = {"line_id": LONG, "file_name": TEXT, "line": TEXT}
COLUMNS = {
    "forum_comments": {
        "id": TEXT,
        "body": TEXT,
        "created_utc": LONG,
        "link_id": TEXT,
        "author_flair_text": TEXT,
        "author": TEXT,
        "community": TEXT,
        "parent_id": TEXT,
        "score": LONG,
        "retrieved_on": LONG,
    },
    "forum_submissions": {
        "id": TEXT,
        "title": TEXT,
        "selftext": TEXT,
        "score": LONG,
        "retrieved_on": LONG,
    },
    "comment_labels": {
        "input_id": TEXT,
        "labeldem": INT,
        "labelgop": INT,
        "labeldjt": INT,
    },
    "comment_lines": LINE_COLUMNS,
    "submission_lines": LINE_COLUMNS,
    "label_lines": LINE_COLUMNS,
    "joined_records": {"record_id": LONG, "file_name": TEXT, "record_text": TEXT},
    "contractions": {"bare": TEXT, "restored": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT},
}

WORDS = [
    "a",
    "b",
    "a_b",
    "cc",
    "good",
    "bad",
    "dont",
    "don't",
    "Café",
    "x😂y",
    "xﬁy",
    "2.5",
    "a-b",
    "a0",
    "null",
]
SEPARATORS = [" "] * 14 + [
    ". ",
    ", ",
    "! ",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "\xa0",
    ' "',
    "' ",
    " http://a.example/b ",
    " \\ ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "?!",
    "http://a.example",
    "[deleted]",
    "hthttp://a tp b",
    "null",
    " a b c ",
    '"',
    "a\\",
]

# The seconds just before and after month boundaries, including a gap month and a pre-1970 timestamp.
TIMESTAMPS = [
    -1,
    0,
    1_704_067_199,
    1_704_067_200,
    1_706_745_599,
    1_706_745_600,
    1_711_929_600,
]


def write_empty_tables(output_dir):
    return _write(output_dir, dict.fromkeys(COLUMNS, ()))


def write_edge_case_tables(output_dir):
    """Write tables with nulls, duplicates, dangling references and skew (one ID has a third of the comment rows)."""
    choice = random.Random(7).choice

    def make_text():
        if choice(range(5)) == 0:
            return choice(EDGE_CASE_TEXTS)
        return "".join(
            choice(WORDS) + choice(SEPARATORS) for _ in range(choice(range(12)))
        )

    def make_comment(i, retrieved_on):
        return (
            f"c{i}",
            make_text(),
            choice(TIMESTAMPS),
            choice(
                [
                    "t3_s0",
                    "t3_s0",
                    "t3_s1",
                    "s2",
                    "t9_s3",
                    "t3_t3_s4",
                    "T3_s0",
                    "t3_gone",
                    "t3_c1",
                    "",
                ]
            ),
            choice([None, "", "North", "north", "North "]),
            choice([None, "[deleted]", "", "user_1", "User_1", "user_2", "user_3"]),
            choice([None, "", "talk", "Talk", "small talk", "ﬁ", "😂"]),
            choice(
                [
                    None,
                    "t3_s0",
                    "t1_gone",
                    f"c{i - 1}",
                    f"t1_c{choice(range(90))}",
                    *[f"t1_c{i - 1}"] * 6,
                ]
            ),
            choice([None, -3, 12]),
            retrieved_on,
        )

    def make_rating(ids):
        return f"c{choice(ids)}", *(
            choice([1, 1, 0, 0, -1, -1, -99, 7, None]) for _ in range(3)
        )

    comments = [make_comment(i, 100) for i in range(90)] + [
        make_comment(i, 200) for i in range(0, 90, 4)
    ]
    comments += [
        (
            "c90",
            "Good good, a b cc!",
            TIMESTAMPS[3],
            "t3_s0",
            None,
            "user_1",
            "talk",
            "t1_c90",
            1,
            100,
        )
    ] * 56
    scores = {
        "s0": 1000,
        "s1": 999,
        "s2": 0,
        "s3": -1,
        "t3_s4": None,
        "s5": 9,
        "c1": 10,
    }
    submissions = [
        (id, make_text(), make_text(), score if ts == 2 else 5, ts)
        for id, score in scores.items()
        for ts in (1, 2)
    ]
    submissions += submissions[:2]
    incoming_comments = [
        make_comment(choice([1, *range(70, 120)]), choice([None, 50, 100, 200, 300]))
        for _ in range(90)
    ]
    joined = [
        (id, make_text(), *labels, "17", "t3_s0", None, choice([id, None]), make_text())
        for id, *labels in (make_rating(range(40)) for _ in range(60))
    ]

    bad_json = ["", " \t", "null", "[]", '{"id":"c1","body":"cut', '{"id":""}']
    bad_json += ['{"id":"c1"} {"id":"c2"}', '{"ID":"c1"}']
    bad_csv = ["", "c1,1", ",1,1,1", "c1,1,x,1", '"c1,1,1,1', 'c"1,1,1,1']
    bad_csv += ["c1,1,1,1\r", "c1, 1,1,1", "c1,1,1,2147483648"]
    bad_records = [
        "",
        'c1,"never closed,1,1,1,17,t3_s0,,c1,t',
        'c1,a"b,1,1,1,17,t3_s0,,c1,t',
    ]
    bad_records += [
        "c1,b,1.0,1,1,17,t3_s0,,c1,t",
        'c1,"too few\nc2,b,1,1,1,17,t3_s0,,c2,t\nfields",1',
    ]

    def make_line_rows(lines):
        shuffled = random.Random(3).sample(lines, len(lines))
        return [
            (i * 7_001 - 9_000, choice(["one.txt", "a b/é=%", ""]), line)
            for i, line in enumerate(shuffled)
        ]

    return _write(
        output_dir,
        {
            "forum_comments": comments,
            "forum_submissions": submissions,
            "comment_labels": [make_rating(range(100)) for _ in range(120)]
            + [("s0", 1, 1, 1), ("C1", 1, 1, 1)],
            "comment_lines": make_line_rows(
                _json_lines("forum_comments", incoming_comments) + bad_json
            ),
            "submission_lines": make_line_rows(
                _json_lines("forum_submissions", submissions) + bad_json
            ),
            "label_lines": make_line_rows(
                [_csv_line(make_rating([1, 1, *range(70, 125)])) for _ in range(80)]
                + bad_csv
            ),
            "joined_records": make_line_rows(
                [_csv_line(record) for record in joined] + bad_records
            ),
            "contractions": [
                ("dont", "don't"),
                ("a", "a'"),
                ("Good", "g'd"),
                ("a_b", "a b"),
            ],
            "documents": [(i, make_text()) for i in range(60)],
        },
    )


def _json_lines(table_name, rows):
    return [
        json.dumps(dict(zip(COLUMNS[table_name], row)), ensure_ascii=i % 2 == 0)
        for i, row in enumerate(rows)
    ]


def _csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _write(output_dir, rows_by_table):
    for name, rows in rows_by_table.items():
        table = pa.Table.from_pylist(
            [dict(zip(COLUMNS[name], row)) for row in rows], pa.schema(COLUMNS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
