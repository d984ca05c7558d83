"""Words between white space as the tokenizer libraries see it."""

import re

# Python's str.split also parts words at these four separators; the tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORD = re.compile("(?:\\S|[\x1c-\x1f])+")


def space_words(text: str) -> list[str]:
    return _WORD.findall(text) if _SEPARATORS.search(text) else text.split()
