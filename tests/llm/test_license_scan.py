import re
import textwrap

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import create_documents_df, generate_prose, read_stored_rows
from wardbook.llm.license_scan import find_licenses
from wardbook.llm.license_templates import standard_templates
from wardbook.llm.queries import license_notices

SHORT_NOTICES = {
    "Apache-2.0": "under the apache license version 2 0",
    "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
    "GPL-3.0": "under the gnu general public license version 3",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "under the mit license",
}
MIT_GRANT = standard_templates()[0][1]


def collect_notices(spark, texts: list[str], **options) -> list[list]:
    return [
        row.notices
        for row in sorted(
            find_licenses(
                create_documents_df(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


def test_notices_match_substring_search(spark, any_corpus):
    def find_expected_licenses(text: str | None) -> str:
        normalized_text = " ".join(re.findall(r"[^\W_]+", (text or "").lower()))
        return ",".join(
            license_id
            for license_id, phrase in SHORT_NOTICES.items()
            if f" {phrase} " in f" {normalized_text} "
        )

    expected = [
        (doc_id, find_expected_licenses(text))
        for doc_id, text in read_stored_rows(any_corpus)
    ]
    assert_rows_equal(
        license_notices(spark, any_corpus).select("doc_id", "licenses"), expected
    )


@pytest.mark.parametrize("words_around", [0, 5, 300])
def test_each_template_matches_only_its_own_license(spark, words_around):
    templates = standard_templates()
    template_texts = enumerate(text for _, text in templates)
    texts = [
        f"\n{text}\n".join(
            [generate_prose(n, words_around), generate_prose(n + 1, words_around)]
        )
        for n, text in template_texts
    ]
    actual = [
        [(notice.license, notice.missing, notice.added) for notice in notices]
        for notices in collect_notices(spark, texts)
    ]
    assert actual == [[(license_id, [], [])] for license_id, _ in templates]


def test_reports_diff_for_wrapped_and_modified_license(spark):
    # The modifications are made up for this test.
    modified_grant = MIT_GRANT.replace("sublicense, ", "").replace(
        "any person", "any friendly person"
    )
    text = (
        "😀 code\n"
        + textwrap.indent(textwrap.fill(modified_grant, 60), " * ")
        + "\nthe end"
    )
    [[notice]] = collect_notices(spark, [text])
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["sublicense"],
        ["friendly"],
    )
    assert (
        re.fullmatch("Permission.*Software", text[notice.start : notice.end], re.DOTALL)
        and notice.saved_bytes > 100
    )


def test_compression_similarity_alone_is_not_a_match(spark):
    reordered_grant = ", ".join(reversed(MIT_GRANT.split(", ")))
    texts = [
        reordered_grant,
        MIT_GRANT[:250],
        "under the GNU General Public License, version 9",
        "Some rights reserved.",
    ]
    assert collect_notices(spark, texts) == [[]] * 4


def test_finds_all_notices_in_long_text(spark):
    text = generate_prose(0, 20_000) + f"\nAll rights reserved. {MIT_GRANT}\n" * 15
    [notices] = collect_notices(spark, [text])
    assert [notice.license for notice in notices] == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ] * 15


def test_custom_templates_require_cues_and_first_duplicate_takes_precedence(spark):
    duplicate_templates = [
        ("First", "use this as you please"),
        ("Second", "Use this as you please!"),
    ]
    with pytest.raises(ValueError, match="cues"):
        collect_notices(spark, [], templates=duplicate_templates)
    [[notice]] = collect_notices(
        spark,
        ["You may use this as you please."],
        templates=duplicate_templates,
        cues=["please"],
    )
    assert notice.license == "First"
