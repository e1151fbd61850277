"""Test licence scanning. All copyright holders are fictitious."""

import hashlib
import re
import textwrap

from phrasemill.llm.known_licences import MIT, LICENCE_TEXTS, read_licences
from phrasemill.llm.licences import scan_licences
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import assert_same_rows, physical_plan, collect_sorted, create_df

MIT_AS_COMMENT = textwrap.indent(
    textwrap.fill(MIT.upper(), 31, break_long_words=False), " * "
).replace("\n", "\r\n")
MIT_SPELLING_VARIANT = MIT.replace("sublicense", "sub-licence").replace(
    "COPYRIGHT HOLDERS", "copyright\nowners"
)

# Maps each input text to its expected licence, or None if it should not match.
FULL_LICENCE_TEXTS = {
    **{text: licence for licence, text in LICENCE_TEXTS.items()},
    f"The MIT License (MIT)\n\nCopyright (c) 2019 Example Ltd\n© Some One\n{MIT}": "MIT",
    f"/* Copyright 2001-2004, Example\n{MIT_AS_COMMENT} */": "MIT",
    MIT_SPELLING_VARIANT.replace(" and ", " & ").replace('"', "“"): "MIT",
    MIT.replace("above copyright", "above\ncopyright"): "MIT",
    f"(C) 1999 Example\nAll rights reserved.\n{LICENCE_TEXTS['BSD-3-Clause']}": "BSD-3-Clause",
    re.sub(r"(?m)^\d\.", "  *", LICENCE_TEXTS["BSD-2-Clause"]): "BSD-2-Clause",
    MIT.replace("free of charge", "for a fee"): None,
    f"{MIT}\nThe Software shall be used for good.": None,
    MIT[:-12]: None,
}


def test_matches_only_identical_normalized_text(spark):
    scanned = scan_licences(
        create_df(spark, enumerate(FULL_LICENCE_TEXTS), DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        scanned.select("doc_id", "licence"), enumerate(FULL_LICENCE_TEXTS.values())
    )
    assert not re.search("Python|Pandas|InArrow", physical_plan(scanned))


def test_finds_notices_on_any_line_of_long_text(spark):
    lines = [
        "// SPDX-License-Identifier: MPL-2.0",
        *["not released under the MIT License"] * 20_000,
    ]
    text = "\n".join([*lines, "This work is licenced under CC BY-SA 4.0!"])
    (row,) = scan_licences(create_df(spark, [(1, text)], DOCUMENTS_SCHEMA)).collect()
    assert (row.licence, row.notices) == (
        None,
        [(1, "MPL-2.0"), (20_002, "CC-BY-SA-4.0")],
    )


def test_handles_edge_case_rows_with_custom_licences(spark):
    licence_rows = [
        ("B", "Use it."),
        ("A", "use  IT"),
        ("C", None),
        ("D", "..."),
        (None, "x"),
    ]
    custom_licences = create_df(spark, licence_rows, "licence string, text string")
    rows = [
        (None, "Use it"),
        (1, "use\nit!"),
        (1, "use\nit!"),
        (2, None),
        (3, ""),
        (4, "Copyright 2020 Example"),
    ]
    documents = create_df(
        spark,
        [(*row, 0, None) for row in rows],
        f"{DOCUMENTS_SCHEMA}, digest int, licence string",
    )
    digest = hashlib.sha256(b"use it").hexdigest()
    assert_same_rows(
        scan_licences(documents, custom_licences).drop("notices"),
        [
            (None, digest, "A"),
            (1, digest, "A"),
            (2, None, None),
            (3, None, None),
            (4, None, None),
        ],
    )
    assert collect_sorted(scan_licences(documents.limit(0), custom_licences)) == []


def test_reads_licences_from_directory(spark, tmp_path):
    # These licences are fictitious.
    (tmp_path / "Share 1.0+.txt").write_text(
        "Terms:\n (a) Share it.\n (b) See section 2. Enjoy.\n"
    )
    (tmp_path / "Keep-2").write_text("Keep it.")
    texts = [
        "TERMS\n- share it\n- see section 2. Enjoy",
        "keep\nit",
        "Terms: share it, see section 3. Enjoy",
    ]
    scanned = scan_licences(
        create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA),
        read_licences(spark, str(tmp_path)),
    )
    assert_same_rows(
        scanned.select("doc_id", "licence"), enumerate(["Share 1.0+", "Keep-2", None])
    )
