"""The Spark tokenizers split exactly like Python's str.split, on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.functions.text import space_tokens, whitespace_tokens

# Every white-space code point of the splitter plus look-alikes that must not split.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_WHITESPACE = "\u200b\u180e\ufeffaZ\u00e9\u0301#@\x00"

text = st.text(alphabet=st.sampled_from(WHITESPACE + NOT_WHITESPACE), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(text, min_size=1, max_size=40))
def test_tokenizers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {
        r.i: (r.ws, r.sp)
        for r in df.select("i", whitespace_tokens("t").alias("ws"), space_tokens("t").alias("sp")).collect()
    }
    for i, t in enumerate(texts):
        assert got[i] == (t.split(), t.split(" ")), repr(t)
