"""Texts in plain Latin script, for which Python's ``re`` can stand in for Unicode classes.

Tokenizers split texts by Unicode properties, which only the slower ``regex``
module knows. Most texts hold nothing but ASCII and the letters of U+00C0 to
U+024F, where explicit ranges say the same.
"""

from __future__ import annotations

import re

LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SPACES = "\t-\r "

_OTHER = re.compile(f"[^\x00-\x7f{LETTERS}]")


def is_plain(text: str) -> bool:
    return text.isascii() or not _OTHER.search(text)
