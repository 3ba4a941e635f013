"""The tokenizer against an independent Python reading, on generated text."""

from __future__ import annotations

import unicodedata

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from feedspark.functions.text import tokens

# Characters drawn from ASCII, Latin-1 and Latin Extended-A, Greek, Cyrillic,
# a few CJK ideographs and emoji, plus separators that matter (#, @, _, TAB).
ALPHABET = st.sampled_from(
    list("abcXYZ019 _#@-.\t")
    + [chr(c) for c in range(0xC0, 0x17F)]
    + list("αβγάέΣψЖжйЙ日記東風🙂🚀ﬁｌＬ")
)


def reference_tokens(text: str) -> list[str]:
    folded = "".join(
        c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn"
    )
    return regex.findall(r"[\p{L}\p{N}\p{Co}]+", folded)


@settings(max_examples=1, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=200, max_size=200))
def test_tokens_match_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    got = [r[0] for r in df.select(tokens("body")).collect()]
    assert got == [reference_tokens(t) for t in texts]
