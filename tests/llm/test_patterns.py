"""Personal-data and page patterns: equality with the plain ones, odd input and very long texts.

All data that looks personal is made up for the test.
"""

import random
import re
import time

import pytest

from quarry.llm import main_text as M
from quarry.llm import private_data as D


def plain_spans(text):
    """The patterns as they are defined, searched from left to right."""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()]
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15]


def test_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789..@@+a-Z% ()é", k=rng.randrange(60)))
        assert D.pattern_spans(text) == plain_spans(text)
    for length in (16, 19):
        for _ in range(300):
            text = "-".join("".join(rng.choices("0123456789", k=length)) for _ in range(rng.randrange(1, 3)))
            assert D.pattern_spans(text) == plain_spans(text)


def test_values_without_spaces_between_are_found():
    model = D.train()
    text = "call 020-7946-0958,020-7946-0999,020-7946-0123 now"
    base, added = D.find_spans([text], model)[0]
    assert not base and D.masked(text, added) == "call <PHONE>,<PHONE>,<PHONE> now"
    text = '{"id":7,"phone":"020-7946-0958","password":"hV7kQ2xW9pLm4"}'
    assert D.masked(text, D.find_spans([text], model)[0][1]) == '{"id":7,"phone":"<PHONE>","password":"<SECRET>"}'


@pytest.mark.parametrize("text", ["7" * 1_000_000, "x" * 999_000 + " a@b", "1." * 500_000, "a1," * 300_000, "+1(" * 300_000],
                         ids=["digits", "letters", "dots", "list", "signs"])
def test_long_texts_take_seconds(text):
    model, start = D.train(steps=5), time.process_time()
    D.find_spans([text], model)
    assert time.process_time() - start < 40


def article(page):
    return [text for _, text in M.parse(page)[1]]


def test_stray_quotes_lose_nothing():
    assert article("<p data-x=it's>One</p><p title=5\">Two</p><p title='a > b'>Three</p><p x=\"open>Four</p>") == [
        "One", "Two", "Three", "Four"]
    assert article("1 < 2 <!-- no > --> <b class=''>and</b> 3") == ["1 < 2 and 3"]
    assert article("<div><p>a</i></div>b</section><li>c<li>d") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("part", ["<a ", "<p x=\">\" ", "<div></p>", "<div x='", "<"])
def test_long_pages_take_seconds(part):
    start = time.process_time()
    M.parse(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 40
