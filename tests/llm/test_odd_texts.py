"""Texts that are broken or odd: they take linear time and have defined results. All are made up for the tests."""

import time

import pyarrow as pa
import pytest

from fedtox.llm import language_spans, main_content, personal_data


@pytest.mark.parametrize("part", ["<a ", "<!--", "<a b='", "<![CDATA[", "<div>", "<div>x", "<ul>x", '<div class="ad">', "</x>", "<b>"])
def test_broken_pages_end_soon(part):
    begin = time.monotonic()
    text = main_content.main_text(f"<article><p>The text before it.</p>{part * 20_000}")
    assert time.monotonic() - begin < 5
    assert text.startswith("The text before it.")


def test_white_space_of_a_megabyte():
    text = f"jane{' ' * 1_000_000}(at) mail (dot) example"
    begin = time.monotonic()
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == [("email", 0, len(text))]
    assert time.monotonic() - begin < 2


def test_signs_and_digits_are_no_language():
    texts = ["3 × 4", "6 ÷ 2", "١٢٣", "१२३", "... 12", "eins", "हिन्दी", "漢字", "안녕", "ไทย"]
    scripts = [language_spans._word_scripts(b).max() for t in texts for b in language_spans.blocks(pa.array([t]), lower=True)]
    names = ["", *language_spans.SCRIPTS]
    assert [names[s] for s in scripts] == ["", "", "", "", "", "Latin", "Devanagari", "Han", "Hangul", "Thai"]
