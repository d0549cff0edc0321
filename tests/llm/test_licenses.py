import re
import textwrap

import pytest
from pyspark.sql import functions as F

from playledger.llm.license_templates import (
    COMMON_TEMPLATES,
    GRANTS,
    Template,
    read_templates,
)
from playledger.llm.licenses import scan_licenses
from tests.llm.corpora import edit_words, make_documents_df, random_prose


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_detects_embedded_notices_and_wrapped_headers(spark, rows, chance, words):
    before = random_prose(chance, words, 200)
    after = random_prose(chance, words, 200)
    header = textwrap.indent(textwrap.fill(" ".join(GRANTS["MIT"].split()), 60), " * ")
    licenses_by_text = {
        f"{before}\nLICENSED UNDER CC BY-NC 4.0\n{after}": ["CC-BY-NC-4.0"],
        f"{before} é🙂. Released under the MIT Licence. {after}": ["MIT"],
        f"/*\n * (c) Someone. All rights reserved.\n *\n{header}\n */\n{after}": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "This work is licensed under the GNU Affero General Public License version 3": [
            "AGPL-3.0"
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        f"{before} A driving license is released under the supervision of a court. {after}": [],
    }
    documents = make_documents_df(
        spark, [*rows, *enumerate(licenses_by_text, 5000)]
    ).withColumn("matches", F.lit(1))
    scanned = scan_licenses(documents).collect()
    assert len(scanned) == len(rows) + len(licenses_by_text)
    assert all(row.licenses == licenses_by_text.get(row.text, []) for row in scanned)
    (inline_row,) = (row for row in scanned if row.doc_id == 5001)
    best_match = inline_row.matches[0]
    assert (inline_row.text[best_match.start : best_match.end], best_match.dice) == (
        "Released under the MIT Licence.",
        1,
    )


def test_detects_header_adjacent_to_code(spark):
    code = "\n".join(f"total_{i} = add(left, right, {i})" for i in range(40))
    header = textwrap.indent(textwrap.fill(" ".join(GRANTS["MIT"].split()), 50), "# ")
    text = f"{code}\n{header}\n{code}"
    (match,) = scan_licenses(make_documents_df(spark, [(1, text)])).first().matches
    assert (match.license, match.dice, text[match.start : match.end]) == (
        "MIT",
        1,
        header,
    )


def test_detects_multi_paragraph_license_in_longer_text(spark, chance, words):
    # Synthetic license text for this test.
    clauses = [
        f"Clause {n}: hummer {n} may hum tune {n}\non day {n}\nonly." for n in range(9)
    ]
    license_text = "\n\n".join(clauses)
    edited_license = license_text.replace("hum tune 4", "whistle tune 4")
    text = f"{random_prose(chance, words, 400)}\n{edited_license}\nmenu\nhome\n{random_prose(chance, words, 400)}"
    scanned_df = scan_licenses(
        make_documents_df(spark, [(1, text)]), [Template("Hum-2.0", license_text)]
    )
    (match,) = scanned_df.first().matches
    assert text[match.start : match.end] == edited_license
    assert 0.9 < match.dice < 1


def test_reports_one_span_per_notice_in_long_text(spark):
    notice = "Released under the MIT License."
    text = "".join(f"é🙂 entry {i}.\r\n  {notice} \r\n\n" for i in range(300))
    matches = scan_licenses(make_documents_df(spark, [(1, text)])).first().matches
    expected = [regex_match.span() for regex_match in re.finditer(notice, text)]
    assert [(match.start, match.end) for match in matches] == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, chance, threshold):
    normalized_texts = [
        " ".join(re.findall(r"[^\W_]+", template.text)) for template in COMMON_TEMPLATES
    ]
    texts = [
        edit_words(chance, text, chance.randint(0, 4)) for text in normalized_texts * 2
    ]
    texts += [
        " ".join(text.split()[chance.randint(0, 5) :]) for text in normalized_texts
    ]
    references = [
        (template.license, bigrams(template.text)) for template in COMMON_TEMPLATES
    ]
    for row in scan_licenses(
        make_documents_df(spark, [*enumerate(texts)]), threshold=threshold
    ).collect():
        doc_bigrams = bigrams(row.text)
        neg_dice, best_license = min(
            (
                -2
                * len(doc_bigrams & ref_bigrams)
                / (len(doc_bigrams) + len(ref_bigrams)),
                license_id,
            )
            for license_id, ref_bigrams in references
        )
        expected = [(best_license, -neg_dice)] if -neg_dice >= threshold else []
        assert [(match.license, match.dice) for match in row.matches] == expected


def test_reads_templates_from_files(spark, tmp_path):
    # Synthetic license text for this test.
    license_text = "Anyone may hum this tune.\n\nNobody may whistle it after dark."
    (tmp_path / "Hum-1.0.txt").write_text(license_text)
    templates = read_templates(spark, str(tmp_path))
    documents = make_documents_df(spark, [(1, license_text.upper())])
    assert templates == [Template("Hum-1.0", license_text)]
    assert scan_licenses(documents, templates).first().licenses == ["Hum-1.0"]
    assert scan_licenses(documents, [Template("Short", "word")]).first().licenses == []
