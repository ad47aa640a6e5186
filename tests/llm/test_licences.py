import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from homefeed.llm import queries
from homefeed.llm.licence_texts import FILE_HEADERS, FULL_TEXTS
from homefeed.llm.licences import known_licences, scan_licences
from tests.compare import assert_rows
from tests.llm.corpus import documents, generate_text

RESULT_COLUMNS = ("doc_id", "licence", "licences")
SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def test_licence_variants_have_same_digest(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictitious.
    variants = [
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ann Example\r\n{mit.upper()}\r\n",
        ),
        (
            "MIT",
            "© Example Ltd\n"
            + mit.replace("sublicense", "sub-licence").replace('"', "“"),
        ),
        (
            "MIT",
            textwrap.indent(
                "Copyright Bo Example\n"
                + textwrap.fill(mit, 11, break_long_words=False),
                " * ",
            ),
        ),
        (
            "BSD-3-Clause",
            "All rights reserved.\n" + bsd.replace("1.", "(a)").replace("2.", "*"),
        ),
        (
            "BSD-3-Clause",
            bsd.replace("HOLDER OR", "OWNER OR").replace("source and", "source &"),
        ),
        *FULL_TEXTS.items(),
        (None, mit.replace("free of charge", "for a fee")),
        (None, mit + " The Software shall be used for good."),
    ]
    docs_df = documents(spark, [(i, text) for i, (_, text) in enumerate(variants)])
    assert_rows(
        scan_licences(docs_df, known_licences(spark)).select(*RESULT_COLUMNS),
        [(i, name, [name] if name else []) for i, (name, _) in enumerate(variants)],
    )


def test_edge_case_rows(spark, no_broadcasts):
    header = textwrap.indent(FILE_HEADERS["MPL-2.0"], "// ")
    long_text = f"{generate_text(0, 50_000)}\nReleased under the MIT License.\n\n{header}\n\n{generate_text(1)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "Copyright 2020"),
        (4, long_text),
        (5, "OURS!"),
        (5, "OURS!"),
    ]
    rows += [
        (None, "ours"),
        (6, "Not licensed under the MIT License."),
        (7, "-" * 100_000),
    ]
    custom_licences = [
        ("B", "Ours."),
        ("A", "ours"),
        ("Blank", "..."),
        ("Null", None),
        (None, "ours"),
    ]
    licences_df = known_licences(spark).union(
        spark.createDataFrame(custom_licences, "licence string, text string")
    )
    assert_rows(
        scan_licences(documents(spark, rows), licences_df).select(*RESULT_COLUMNS),
        [
            *((doc_id, None, []) for doc_id in (1, 2, 3, 6, 7)),
            *[(4, None, ["MIT", "MPL-2.0"]), (5, "A", ["A"]), (None, "A", ["A"])],
        ],
    )


def test_query_detects_licence_notices_in_corpus(spark, small_tables):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Released under the MIT License.": "MIT",
    }
    docs_df = queries.read_documents(spark, small_tables)
    rows = (
        queries.document_licences(spark, small_tables).join(docs_df, "doc_id").collect()
    )
    assert len(rows) == docs_df.count() and any(row.licences for row in rows)
    for row in rows:
        assert {
            notices[line] for line in row.text.split("\n") if line in notices
        } <= set(row.licences)
        assert not row.licences or "licen" in row.text.lower()


def test_empty_input(spark):
    assert scan_licences(documents(spark, []), known_licences(spark)).isEmpty()


def test_strips_only_holder_from_copyright_line(spark):
    mit = FULL_TEXTS["MIT"]
    paragraphs = mit.replace("\nThe above", "\n\nThe above").replace(
        "\nTHE SOFT", "\n\nTHE SOFT"
    )
    # The copyright holders are fictitious.
    holder = "Dr. A. B. Example <no.reply@example.org>"
    cases = [
        (f"Copyright 2020 Ann. Commercial use is forbidden.\n{mit}", None, ["MIT"]),
        (f"Copyright 2020 Ann, for research only\n{mit}", None, ["MIT"]),
        ("Copyright 2020 Ann. Licensed under the MIT License.", "MIT", ["MIT"]),
        (f"MIT License Copyright (c) 2020 Ann {' '.join(mit.split())}", "MIT", ["MIT"]),
        (f"© 2020 {holder}. All rights reserved.\n{mit}", "MIT", ["MIT"]),
        (
            f"Copyright 2019-2021 Example Co. Ltd. and contributors\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (f"import os\n{paragraphs}\nprint('héllo')", None, ["MIT"]),
        (
            f"{FULL_TEXTS['ISC']}\n\n{mit}\n{FULL_TEXTS['Zlib']}",
            None,
            ["ISC", "MIT", "Zlib"],
        ),
    ]
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    assert_rows(
        scan_licences(docs_df, known_licences(spark)).select(*RESULT_COLUMNS),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES.exists(), reason="this system ships no licence texts"
)
def test_long_licences_match_regardless_of_formatting(spark):
    spdx_ids = {
        "GPL-2": "GPL-2.0-only",
        "GPL-3": "GPL-3.0-only",
        "LGPL-2.1": "LGPL-2.1-only",
    }
    spdx_ids |= {name: name for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0")}
    cases = []
    for filename, name in spdx_ids.items():
        text = (SYSTEM_LICENCES / filename).read_text()
        rewrapped = "\n".join(
            (
                line
                if "Copyright" in line
                else textwrap.fill(line, 30, break_long_words=False)
            )
            for line in text.split("\n")
        )
        # A source file header quoted in the licence's appendix is detected as a separate match.
        header_matches = sorted(
            FILE_HEADERS.keys() & {name.replace("only", "or-later")}
        )
        all_matches = sorted({name, *header_matches})
        cases += [
            (text, name, all_matches),
            (
                rewrapped.replace("License", "LICENCE").replace("[yyyy]", "2021"),
                name,
                all_matches,
            ),
            (f"#!/bin/sh\n{textwrap.indent(text, '# ')}exit", None, all_matches),
            (text.replace(" not ", " ", 1), None, header_matches),
        ]
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    assert_rows(
        scan_licences(docs_df, known_licences(spark)).select(*RESULT_COLUMNS),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )


def test_scan_matches_brute_force_over_all_line_ranges(spark):
    def normalize(text: str) -> str:
        body_lines = (
            line for line in text.split("\n") if not line.startswith("Copyright 20")
        )
        return re.sub(r"[\W_]", "", "".join(body_lines).lower())

    # Synthetic licence texts, some of which share a prefix or contain one another.
    clauses = [generate_text(n, 30, "äbdefghk字") for n in range(4)]
    licences = {
        f"{a}-{b}": "\n".join(clauses[a:b]) for a in range(4) for b in range(a + 1, 5)
    }
    texts = [
        layout.format(textwrap.fill(text.upper(), width))
        for text in licences.values()
        for width in (9, 200)
        for layout in ("Copyright 2001 Ann\n{}", "x\n{0}\n\n{0}\ny", "x {}", "{} y")
    ] + list(licences.values())
    licence_by_text = {normalize(text): name for name, text in licences.items()}
    expected = []
    for n, text in enumerate(texts):
        lines = list(map(normalize, text.split("\n")))
        spans = {"".join(lines[a:b]) for b in range(len(lines) + 1) for a in range(b)}
        matches = sorted(
            licence_by_text[span] for span in spans & licence_by_text.keys()
        )
        digest = sha256(normalize(text).encode()).hexdigest()
        expected.append((n, digest, licence_by_text.get(normalize(text)), matches))
    licences_df = spark.createDataFrame(licences.items(), "licence string, text string")
    result_df = scan_licences(documents(spark, list(enumerate(texts))), licences_df)
    assert_rows(result_df.drop("text_hash"), expected)
