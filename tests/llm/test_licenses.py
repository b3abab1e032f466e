import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from reusetrace.llm import queries
from reusetrace.llm.license_texts import EQUIVALENT_WORDS, FULL_TEXTS, RESERVED_ID
from reusetrace.llm.licenses import known_licenses, scan_licenses
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import make_df, rows

KNOWN_LICENSES_SCHEMA = "license_id string, text string"
MIT = FULL_TEXTS["MIT"]
COPYRIGHT_PATTERN = r"copyright *(\(c\)|[©\d\[<{])|©|\(c\) *\d{4}"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def reference_canonical_text(text):
    """Canonicalize the text line by line and return it as UTF-8 bytes."""
    words, after_copyright = [], False
    for line in re.split(r"\r\n?|\n", text.lower()):
        stripped = re.sub(r"^(?:[^\w(©]|_)*", "", line)
        if after_copyright and stripped.startswith("all rights reserved"):
            line = stripped.removeprefix("all rights reserved")
            after_copyright = False
        elif after_copyright := bool(re.match(COPYRIGHT_PATTERN, stripped)):
            terms = re.search(r" (licen[cs]ed|released) under.*| spdx-.*", stripped)
            line = terms[0] if terms else ""
        else:
            line = re.sub(r"^\(?(\d\d?[.)]|[a-z]\))(?=[ \t]+[^\W\d_])", "", stripped)
        words += re.findall(r"[^\W_]+", line.replace("&", " and "))
    return "".join(EQUIVALENT_WORDS.get(word, word) for word in words).encode()


def test_digests_match_reference_canonicalization(spark, data_dir):
    docs = rows(
        read_table(spark, str(data_dir / "sf0.001"), "documents"), "doc_id", "text"
    )
    docs += enumerate(FULL_TEXTS.values(), 10_000)
    expected = [
        (n, hashlib.sha256(reference_canonical_text(text)).hexdigest())
        for n, text in docs
    ]
    scanned = scan_licenses(
        make_corpus_df(spark, docs), make_df(spark, [], KNOWN_LICENSES_SCHEMA)
    )
    assert rows(scanned, "doc_id", "digest") == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system ships no licence files"
)
def test_detects_system_licenses_standalone_and_embedded(spark):
    spdx_ids = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    spdx_ids |= {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.3", "LGPL-2.1", "MPL-2.0")
    }
    texts = [(SYSTEM_LICENSES / name).read_text() for name in spdx_ids]
    embedded = [
        f"{prose(1, 30)}\n{textwrap.indent(text, '// ')}\nint main() {{}}"
        for text in texts
    ]
    scanned = scan_licenses(
        make_corpus_df(spark, enumerate(texts + embedded)), known_licenses(spark)
    )
    actual = scanned.orderBy("doc_id").collect()
    assert [row.license_id for row in actual] == [
        *spdx_ids.values(),
        *[None] * len(spdx_ids),
    ]
    assert all(
        name in row.licenses for name, row in zip([*spdx_ids.values()] * 2, actual)
    )


def test_detects_licenses_in_readmes_code_headers_and_copyright_lines(spark):
    # The copyright holder is fictitious.
    cases = [
        (f"# Tool\n\n{prose(1, 40)}\n\n## Licence\n\n{MIT}\n\nThanks!", "MIT"),
        (f"{textwrap.indent(FULL_TEXTS['Apache-2.0'], '# ')}\nimport os", "Apache-2.0"),
        ("Copyright 2031 Nobody Ltd. Licensed under the MIT License.\nx = 1", "MIT"),
        ("/* SPDX-License-Identifier: GPL-2.0-only */\nint x;", "GPL-2.0-only"),
        ("# SPDX-License-Identifier: GPL-3.0-or-later\nx = 1", "GPL-3.0-or-later"),
    ]
    docs = make_corpus_df(spark, enumerate(text for text, _ in cases))
    actual = rows(scan_licenses(docs, known_licenses(spark)), "doc_id", "licenses")
    assert actual == [(n, [name]) for n, (_, name) in enumerate(cases)]


def test_matching_ignores_formatting_but_not_wording(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("HOLDER", "OWNER").replace("1. ", "* ")
    wrapped_mit = textwrap.fill(MIT.replace("sublicense", "sub-licence"), 31)
    # The copyright holders are fictitious.
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{MIT.upper()}",
            "MIT",
        ),
        (textwrap.indent(wrapped_mit, " # "), "MIT"),
        (
            f"© Nobody Ltd\nAll rights reserved.\n{bsd.replace(' and ', ' & ')}",
            "BSD-3-Clause",
        ),
        (
            FULL_TEXTS["Apache-2.0"].replace("http", "https").replace('"', "”"),
            "Apache-2.0",
        ),
        (FULL_TEXTS["0BSD"], "0BSD"),
        (FULL_TEXTS["ISC"], "ISC"),
        (MIT.replace("free of charge", "for a charge"), None),
        (f"{MIT} Not for military use.", None),
    ]
    docs = make_corpus_df(spark, enumerate(text for text, _ in cases))
    actual = rows(
        scan_licenses(docs, known_licenses(spark)), "doc_id", "license_id", "licenses"
    )
    assert actual == [
        (n, name, [name] if name else []) for n, (_, name) in enumerate(cases)
    ]


def test_line_and_paragraph_matching_with_edge_case_documents(spark):
    embedded = [
        (
            1,
            f"{prose(1, 50)}\n// SPDX-License-Identifier: MPL-2.0\nAll rights reserved.",
        ),
        (2, f"{prose(2, 50)}\n\n{textwrap.fill(MIT)}\n \n{prose(3, 50)}"),
        (3, "It is not released under the MIT License."),
    ]
    scanned = scan_licenses(
        make_corpus_df(spark, make_edge_case_rows() + embedded), known_licenses(spark)
    )
    expected = [(1, None, [RESERVED_ID, "MPL-2.0"]), (2, None, ["MIT"]), (3, None, [])]
    expected += [(doc_id, None, []) for doc_id, _ in make_edge_case_rows()]
    assert rows(scanned, "doc_id", "license_id", "licenses") == in_order(expected)


def test_custom_catalog_with_duplicate_null_and_empty_entries(spark):
    catalog = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        ("A", "Do as you like!"),
    ]
    catalog += [("C", None), ("D", "..."), (None, "other")]
    docs = make_corpus_df(
        spark, [(1, "Do, as you like"), (1, "Do, as you like"), (2, None), (3, "other")]
    )
    canonical = b"doasyoulike", b"", b"other"
    license_digest, empty_digest, other_digest = (
        hashlib.sha256(text).hexdigest() for text in canonical
    )
    assert rows(
        scan_licenses(docs, make_df(spark, catalog, KNOWN_LICENSES_SCHEMA))
    ) == [
        *[(1, license_digest, "A", ["A", "B"])] * 2,
        (2, empty_digest, None, []),
        (3, other_digest, None, []),
    ]


def test_empty_tables(spark):
    assert scan_licenses(make_corpus_df(spark, []), known_licenses(spark)).isEmpty()
    unmatched = scan_licenses(
        make_corpus_df(spark, [(1, MIT)]), make_df(spark, [], KNOWN_LICENSES_SCHEMA)
    )
    assert rows(unmatched, "doc_id", "license_id") == [(1, None)]


def test_query_finds_every_notice(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        RESERVED_ID: "All rights reserved",
        "MIT": "MIT License",
    }
    docs = rows(read_table(spark, dataset_dir, "documents"), "doc_id", "text")
    expected = [
        (n, ",".join(key for key in notices if notices[key] in text))
        for n, text in docs
    ]
    assert (
        rows(queries.document_licenses(spark, dataset_dir), "doc_id", "licenses")
        == expected
    )
