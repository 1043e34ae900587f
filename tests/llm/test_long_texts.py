"""Unbroken texts of a megabyte must not take more than linear time, and found spans must be those of the plain patterns."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from claimforge.llm import personal_data, toxicity, url_filter


def made_up(unit: str) -> str:
    return (unit * (1_000_000 // len(unit) + 1))[:1_000_000]


@pytest.mark.parametrize("text", [made_up("a") + " @", made_up("7") + ".", made_up("a1") + "@", made_up("+1 "), made_up("a.b@"),
                                  made_up("<"), made_up("<script "), made_up("555-010-1234 a@b.cd "), made_up("Ab*")])
def test_long_texts_take_seconds(text):
    start = time.monotonic()
    personal_data.spans(text, np.zeros(len(personal_data.WIDE) + 6))
    toxicity.features(text, toxicity._automaton(toxicity.INSULTS))
    url_filter._WORD.findall(url_filter._TAG.sub(" ", text))
    assert time.monotonic() - start < 20


def test_mail_and_ip_spans_are_those_of_the_plain_patterns():
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(4)
    for _ in range(20_000):
        text = "".join(pick.choices("a1._%@- ", [4, 4, 6, 1, 1, 3, 1, 1], k=pick.randint(1, 40)))
        found = personal_data.strict_spans(text)
        assert [s[:2] for s in found if s[2] == "email"] == [m.span() for m in mail.finditer(text)]
        assert [s[:2] for s in found if s[2] == "ip"] == [
            m.span() for m in ip.finditer(text) if all(int(part) < 256 for part in m[0].split("."))]
